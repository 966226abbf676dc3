"""Tests for job shuffle behavior and how parallelism scales with input size."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from salesmart.models.jobs import return_risk_model
from salesmart.operators import sizing
from salesmart.operators.communities import detect_communities
from salesmart.operators.pagerank import basket_pagerank
from salesmart.reports import jobs as reports
from salesmart.storage import ranges
from salesmart.storage.corrections import apply_diff
from salesmart.storage.store import Table
from salesmart.streaming.jobs import stream_trending_products
from salesmart.warehouse import jobs as loads
from salesmart.warehouse.guard import OrphanedSalesError
from salesmart.warehouse.schema import REJECTED_ITEMS
from tests.compare import assert_matches_statement
from tests.shops import Shop, build_tiny_shop


@pytest.fixture
def written(settings, monkeypatch):
    """Capture the path and physical plan of each Parquet write, with auto-broadcast disabled."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans.append(f"{path}\n{get_executed_plan(writer._df)}")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


@pytest.fixture
def rows_per_task(monkeypatch):
    return lambda num_rows: monkeypatch.setattr(sizing, "ROWS_PER_TASK", num_rows)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_shuffle_partitions(plans: list[str], key: str) -> int:
    """Return the maximum partition count among shuffles whose first partitioning key is `key`."""
    counts = re.findall(
        rf"Exchange hashpartitioning\({key}#[^)]*, (\d+)\)", "".join(plans)
    )
    return max(map(int, counts))


def test_sliding_window_partitions_scale_with_fanout(
    spark, tiny_dir, written, rows_per_task
):
    rows_per_task(3)

    result = stream_trending_products(spark, tiny_dir)

    # Three products on a single day each fall into seven sliding weekly windows.
    assert get_max_shuffle_partitions(written, "product_id") == 7
    assert_matches_statement(result, stream_trending_products, tiny_dir)


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_fact_build_joins_numbers_and_writes_sales_by_row_range(
    spark, store, tmp_path, written, rows_per_task, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(ranges, "MAX_BROADCAST_IDS", broadcast_ids)
    rows_per_task(6)
    shop = Shop()
    shop.customer(1)
    shop.product(1)
    for order_id in (1, 2, 3):
        shop.order(order_id, day=f"2023-0{order_id}-01")
    # Orders span multiple row ranges, and one range contains no sales.
    order_ids = [1, 2, 3, None, 3, 1, *[404] * 6, *[3, 2, 1] * 4]
    for i, order_id in enumerate(order_ids):
        shop.item(order_id, 404 if i == 14 else 1, row_no=(i - 9) * 2**30)
    data_dir = shop.land(tmp_path / "landing")

    result = loads.fact_sales_build(spark, data_dir, store.root)

    assert_matches_statement(result, loads.fact_sales_build, data_dir)
    rejected_counts = dict(
        store.read(REJECTED_ITEMS).groupBy("reason").count().collect()
    )
    assert rejected_counts == {"no_order": 7, "no_product": 1}
    (fact_plan,) = (
        plan for plan in written if "/tables/fact_sales/" in plan.splitlines()[0]
    )
    assert not re.search(r"hashpartitioning\(~?(month_id|order_id)", fact_plan)


def test_invalid_item_does_not_quarantine_sale_in_another_row_range(
    spark, store, tmp_path, rows_per_task
):
    rows_per_task(2)
    shop = Shop()
    shop.customer(1)
    shop.product(1)
    shop.order(1)
    for i, product_id in enumerate([404, 1, 1, 1]):
        shop.item(1, product_id, row_no=(i + 1) * 2**30)

    loads.fact_sales_build(spark, shop.land(tmp_path / "landing"), store.root)

    rejected_rows = store.read(REJECTED_ITEMS).select("row_no", "reason").collect()
    assert list(map(tuple, rejected_rows)) == [(2**30, "no_product")]


def test_dimension_deduplication_uses_partial_window_group_limit(
    spark, messy_dir, written
):
    result = loads.dim_customer_build(spark, messy_dir)

    plans = "".join(written)
    assert "max_by" not in plans and re.search("WindowGroupLimit .*Partial", plans)
    assert_matches_statement(result, loads.dim_customer_build, messy_dir)


def test_fact_build_with_orphaned_sales_fails_before_writing(
    spark, warehouse, tmp_path, written
):
    shop = build_tiny_shop()
    shop.product(4)
    shop.item(10, 4)

    with pytest.raises(OrphanedSalesError, match="product_id in 1"):
        loads.fact_sales_build(spark, shop.land(tmp_path / "landing"), warehouse.root)

    assert not any(plan.startswith(warehouse.root) for plan in written)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a skewed dataset of 12,000 items, a third of which belong to one order."""
    shop = build_tiny_shop()
    for order_id in range(100, 2100):
        status = "completed" if order_id % 5 else "returned"
        shop.order(order_id, order_id % 3 + 1, f"{2023 + order_id % 2}-06-01", status)
        for line in range(6):
            shop.item(order_id if line < 4 else 10, (order_id + line) % 3 + 1)
    return shop.land(tmp_path_factory.mktemp("busy"))


def test_sales_cube_partitions_scale_with_input(
    spark, busy_dir, written, rows_per_task
):
    rows_per_task(1000)

    result = reports.sales_cube(spark, busy_dir)

    assert get_max_shuffle_partitions(written, "order_id") >= 8
    assert get_max_shuffle_partitions(written, "customer_id") == 13
    assert_matches_statement(result, reports.sales_cube, busy_dir)


def test_pagerank_avoids_edge_shuffle_and_matches_join_fallback(
    spark, written, monkeypatch
):
    edges_df = spark.range(90).selectExpr(
        "id div 3 as basket", "id % 13 as item", "3L as size"
    )

    broadcast_scores = dict(basket_pagerank(edges_df).select("item", "score").collect())

    assert not re.search(
        r"hashpartitioning\(~?basket#.*ENSURE_REQUIREMENTS", "".join(written)
    )
    monkeypatch.setattr(ranges, "MAX_BROADCAST_IDS", 0)
    join_scores = dict(basket_pagerank(edges_df).select("item", "score").collect())
    assert len(broadcast_scores) == 13 and broadcast_scores == pytest.approx(
        join_scores, rel=1e-9
    )


def test_return_rates_partitions_scale_with_input(
    spark, busy_dir, written, rows_per_task
):
    rows_per_task(1000)

    result = reports.product_return_rates(spark, busy_dir)

    assert get_max_shuffle_partitions(written, "order_id") >= 8
    assert_matches_statement(result, reports.product_return_rates, busy_dir)


def test_communities_avoid_edge_shuffle_and_match_join_fallback(
    spark, written, monkeypatch
):
    edges_df = spark.range(300).selectExpr(
        "id div 5 as member",
        "pmod(hash(id), 8) * 3 + id div 5 % 3 as item",
        "id % 7 + 1 as member_weight",
        "id % 4 + 1 as item_weight",
    )

    broadcast_labels = dict(detect_communities(edges_df, "member", "item", 2).collect())

    assert not re.search(
        r"hashpartitioning\(~?member#.*ENSURE_REQUIREMENTS", "".join(written)
    )
    monkeypatch.setattr(ranges, "MAX_BROADCAST_IDS", 0)
    assert broadcast_labels == dict(
        detect_communities(edges_df, "member", "item", 2).collect()
    )
    assert len(broadcast_labels) == 60 and len(set(broadcast_labels.values())) >= 3


def test_status_merge_shuffles_only_changed_sales(spark, warehouse, tmp_path, written):
    shop = build_tiny_shop()
    shop.change(1, 10, "returned", "2022-02-02")
    data_dir = shop.land(tmp_path / "landing")

    result = loads.fact_status_merge(spark, data_dir, warehouse.root)

    (merge_plan,) = (
        plan for plan in written if "fact_sales_corrections" in plan.splitlines()[0]
    )
    assert (
        re.search(r"Filter .*order_id#\d+L = 10\b", merge_plan)
        and "FullOuter" not in merge_plan
    )
    assert_matches_statement(result, loads.fact_status_merge, data_dir)


def test_return_risk_partitions_scale_with_input(
    spark, busy_dir, written, rows_per_task
):
    rows_per_task(1000)

    scored_df = return_risk_model(spark, busy_dir)

    assert get_max_shuffle_partitions(written, "order_id") >= 8
    assert sorted(row.order_id for row in scored_df.collect()) == [
        15,
        *range(101, 2100, 2),
    ]


def test_rows_are_filtered_before_corrections_are_applied(spark, store, written):
    table = Table("prices", {"id": "bigint", "price": "bigint"}, key="id")
    stored_df = spark.range(6).selectExpr("id", "id % 2 as price")
    lookup_df = spark.range(1, 2).selectExpr("id as price", "true as wanted")
    with store.update() as txn:
        txn.replace(table, stored_df)
        updated_df = spark.sql("VALUES (0, 1), (1, 0), (2, 0) AS made(id, price)")
        apply_diff(txn, table, stored_df.filter("id < 4"), updated_df)

    def filter_by_price(df):
        return df.join(lookup_df.hint("broadcast"), "price").select(*table.columns)

    result = txn.read_picked(table, filter_by_price)

    assert get_executed_plan(result).index("LeftAnti") < get_executed_plan(
        result
    ).index("BroadcastHashJoin")
    assert sorted(map(tuple, result.collect())) == [(0, 1), (5, 1)]


def test_incremental_load_materializes_items_once_without_fact_shuffle(
    spark, tmp_path, written
):
    cutoff = date(2024, 6, 1)
    shop = Shop()
    shop.customer(1)
    shop.product(1)
    shop.order(1)
    shop.item(1)
    shop.product(1, unit_cost="7", load_date=cutoff)
    shop.item(1, load_date=cutoff)

    steps = loads.fact_incremental_load(
        spark, shop.land(tmp_path / "landing"), cutoffs=[cutoff]
    )

    (stale_rows_plan,) = (plan for plan in written if "_is_news" in plan)
    (items_plan,) = (plan for plan in written if "min_by" in plan)
    assert (
        "SortMergeJoin" not in stale_rows_plan
        and "ShuffledHashJoin" not in stale_rows_plan
    )
    assert "order_known" not in items_plan
    assert list(map(tuple, steps.collect())) == [
        (1, 1, 1, 0, 10, 6),
        (2, 2, 1, 0, 20, 6),
    ]
