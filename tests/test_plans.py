"""Tests for Spark's physical plans when no table is small enough to broadcast."""

import re

import pytest

from salesmart.quality import jobs as quality
from salesmart.reports import jobs as reports
from salesmart.reports.kpis import KPI_REPORTS
from salesmart.warehouse.schema import FACT_SALES

SINGLE_SCAN_JOBS = [
    *(getattr(reports, f"kpi_{report.__name__}") for report in KPI_REPORTS),
    reports.category_top_products,
    reports.cohort_retention,
    reports.daily_revenue_anomalies,
    reports.margin_at_historic_cost,
    reports.new_vs_returning_revenue,
    reports.price_volume_bridge,
    reports.repurchase_gaps,
    reports.rolling_active_customers,
    quality.defaulted_lookups,
    quality.foreign_key_check,
    quality.order_total_reconciliation,
]


@pytest.fixture
def plan(settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def find_table_scans(plan_text: str, table: str) -> list[str]:
    return re.findall(rf"FileScan parquet \[.*/{table}.*", plan_text)


@pytest.mark.parametrize("job", SINGLE_SCAN_JOBS)
def test_scans_items_once_without_broadcast_cross_join_or_python_udf(
    spark, tiny_dir, plan, job
):
    plan_text = plan(job(spark, tiny_dir))

    assert len(find_table_scans(plan_text, "src_order_items")) == 1
    assert not re.search("Broadcast|Cartesian|Python", plan_text)


def test_revenue_from_sources_avoids_sort_aggregate_and_prunes_columns(
    spark, tiny_dir, plan
):
    plan_text = plan(reports.kpi_monthly_trend(spark, tiny_dir))

    assert "SortAggregate" not in plan_text
    assert not re.search("first_name|product_name|subtotal|payment_method", plan_text)


def test_revenue_from_warehouse_is_single_scan_with_filter_pushdown(
    spark, warehouse_dir, plan
):
    plan_text = plan(reports.kpi_yoy_growth(spark, warehouse_dir))

    assert "Join" not in plan_text
    assert "EqualTo(status,completed)" in plan_text
    assert (
        "ReadSchema: struct<date_id:int,net_revenue:decimal(28,4),status:string>"
        in plan_text
    )


def test_month_filter_prunes_partitions(warehouse, plan):
    plan_text = plan(warehouse.read(FACT_SALES).filter("month_id = 202201"))

    assert re.search(r"PartitionFilters: \[[^]]*= 202201", plan_text)
