"""Tests for KPIs against hand-computed values, and for reports with no exact reference query."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from salesmart.quality.jobs import duplicate_key_check
from salesmart.reports import jobs
from salesmart.reports.kpis import KPI_REPORTS
from salesmart.reports.orders import SAMPLED_ITEMS
from salesmart.storage.store import Store
from salesmart.warehouse.jobs import csv_to_warehouse_load
from tests.compare import assert_matches_statement, assert_rows, select
from tests.shops import Shop, build_tiny_shop

EXPECTED_REPORT_ROWS = {
    "kpi_revenue_overview": [(499.92, 482.4255, 280.7, 201.7255, 41.81)],
    "kpi_monthly_trend": [
        (2022, 1, "January", 2, 304.4355, 128.8855, 76.11),
        (2023, 12, "December", 1, 168.0, 67.9, 84.0),
        (2024, 12, "December", 1, 9.99, 4.94, 9.99),
    ],
    "kpi_channel_revenue": [
        ("online", "digital", 2, 396.4715, 82.18),
        ("store", "physical", 1, 75.964, 15.75),
        ("mobile_app", "digital", 1, 9.99, 2.07),
    ],
    "kpi_top_products": [
        ("Laptop", "Electronics", 3, 300.0, 119.7, 39.9),
        ("Rug", "Home & Garden", 3, 108.0, 48.0, 44.44),
        ("Yoga Mat", "Sports", 8, 74.4255, 34.0255, 45.72),
    ],
    "kpi_category_revenue": [
        ("Electronics", 2, 3, 300.0, 119.7, 39.9),
        ("Home & Garden", 2, 3, 108.0, 48.0, 44.44),
        ("Sports", 3, 8, 74.4255, 34.0255, 45.72),
    ],
    "kpi_segment_performance": [
        ("Retail", 1, 2, 396.4715, 396.47),
        ("Wholesale", 1, 1, 75.964, 75.96),
        ("Online", 1, 1, 9.99, 9.99),
    ],
    "kpi_top_customers": [
        (
            1,
            "Ana Ruiz",
            "Bogotá",
            "Retail",
            2,
            396.4715,
            date(2022, 1, 1),
            date(2023, 12, 31),
        ),
        (
            2,
            "Bo Li",
            "Lima",
            "Wholesale",
            1,
            75.964,
            date(2022, 1, 3),
            date(2022, 1, 3),
        ),
        (
            3,
            "Cy Doe",
            "Dallas",
            "Online",
            1,
            9.99,
            date(2024, 12, 30),
            date(2024, 12, 30),
        ),
    ],
    "kpi_status_mix": [
        ("completed", 4, 66.67, 499.92),
        ("cancelled", 1, 16.67, 120.0),
        ("returned", 1, 16.67, 100.0),
    ],
    "kpi_weekend_weekday": [
        ("Weekday", 2, 85.954, 28.65),
        ("Weekend", 2, 396.4715, 99.12),
    ],
    "kpi_yoy_growth": [
        (2022, 304.4355, None, None),
        (2023, 168.0, 304.4355, -44.82),
        (2024, 9.99, 168.0, -94.05),
    ],
}


@pytest.fixture(scope="module")
def tiny_warehouse(spark, tmp_path_factory):
    """Load the tiny shop from CSV files and return the warehouse path."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    csv_dir = build_tiny_shop().write_csv_files(tmp_path_factory.mktemp("csv"))
    csv_to_warehouse_load(spark, csv_dir, warehouse_dir, strict=True)
    return warehouse_dir


@pytest.mark.parametrize("name", EXPECTED_REPORT_ROWS)
@pytest.mark.parametrize("folder", ["tiny_dir", "tiny_warehouse"])
def test_kpis_match_hand_computed_values(spark, request, name, folder):
    kpi_df = getattr(jobs, name)(spark, request.getfixturevalue(folder))

    assert_rows(
        kpi_df.collect(),
        EXPECTED_REPORT_ROWS[name],
        ordered=name != "kpi_weekend_weekday",
    )


def test_duplicate_key_check_runs_on_csv_loaded_sources(spark, tiny_warehouse):
    duplicates = duplicate_key_check(spark, tiny_warehouse).collect()

    assert [row[:4] for row in duplicates] == [("src_customers", 3, 2, 2)]


def test_ties_break_by_lowest_id_and_zero_revenue_yields_null_percentages(
    spark, tmp_path
):
    shop = Shop()
    for i in range(12, 0, -1):
        shop.customer(i)
        shop.product(i, category=str(i))
        shop.order(i, i, "2020-05-05" if i % 2 else "2023-05-05")
        shop.item(i, i, price="0")
    data_dir = shop.land(tmp_path)

    products_df = jobs.kpi_top_products(spark, data_dir).select(
        "category", "margin_pct"
    )
    assert products_df.collect() == [(str(i), None) for i in range(1, 11)]
    customers = jobs.kpi_top_customers(spark, data_dir).collect()
    assert [row.customer_id for row in customers] == list(range(1, 11))
    growth = jobs.kpi_yoy_growth(spark, data_dir).collect()
    assert growth == [(2020, 0.0, None, None), (2023, 0.0, 0.0, None)]


def test_publish_overwrites_previous_kpis(spark, store, tiny_dir, messy_dir):
    jobs.kpi_report_publish(spark, tiny_dir, store.root)
    jobs.kpi_report_publish(spark, messy_dir, store.root)

    snapshot = store.beside("kpis").snapshot()
    for report in KPI_REPORTS:
        published_df = snapshot.read(snapshot.tables[report.__name__])
        job = getattr(jobs, f"kpi_{report.__name__}")
        assert_matches_statement(published_df, job, messy_dir, in_any_order=True)


@pytest.mark.parametrize("folder", ["messy_dir", "medium_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT ['month', 'year', NULL, 'all'][grouping(year, month) + 1], year, month, count(*),
            count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM completed_sales GROUP BY ROLLUP (year, month) HAVING count(*) > 0
    """
    expected = {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2)
        for row in select(data_dir, sql)
    }

    estimates = jobs.approx_distinct_buyers(spark, data_dir).collect()

    assert {row[:4]: row[4:] for row in estimates} == expected


@pytest.mark.parametrize("folder", ["messy_dir", "medium_dir", "empty_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    values = defaultdict(list)
    sql = "SELECT segment, sum(net) FROM completed_sales GROUP BY segment, order_id ORDER BY 2"
    for segment, value in select(data_dir, sql):
        values[segment].append(value)

    estimates = jobs.approx_order_value_quantiles(spark, data_dir).collect()

    expected = [
        (seg, pct, len(values[seg])) for seg in values for pct in (10, 50, 90, 95, 99)
    ]
    assert_rows([row[:3] for row in estimates], expected)
    for segment, percentile, count, value in estimates:
        first = bisect_left(values[segment], value) + 1
        last = bisect_right(values[segment], value)
        tolerance = 0.005 * count + 1
        assert (
            first <= last
            and first - tolerance <= percentile * count / 100 <= last + tolerance
        )


@pytest.mark.parametrize("folder", ["messy_dir", "medium_dir", "empty_dir"])
def test_heavy_hitter_products_match_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT product_id, count(*), sum(count(*)) OVER () AS total FROM src_order_items
        WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY count(*) * 200 >= total
    """

    assert_rows(
        jobs.approx_heavy_products(spark, data_dir).collect(), select(data_dir, sql)
    )


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_audit_sample_contains_complete_orders_from_every_stratum(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    orders_sql = """
        SELECT order_id, channel_name, status, count(*) OVER (PARTITION BY channel_name, status),
            (SELECT count(*) FROM src_order_items i WHERE i.order_id = o.order_id)
        FROM current_orders o
    """
    orders = set(select(data_dir, orders_sql))

    sample = jobs.order_audit_sample(spark, data_dir, str(tmp_path)).collect()

    assert len({row[:5] for row in sample} & orders) == len(sample)
    expected_sizes = {order[1:3]: math.ceil(order[3] / 50) for order in orders}
    assert Counter(row[1:3] for row in sample) == expected_sizes
    assert sum(row.weight for row in sample) == pytest.approx(len(orders))
    stored_items_df = Store(spark, str(tmp_path)).read(SAMPLED_ITEMS)
    assert stored_items_df.count() == sum(row.item_rows for row in sample)
