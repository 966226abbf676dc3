"""Tests for warehouse load output, idempotency and failure recovery."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from salesmart.reports.jobs import kpi_revenue_overview, warehouse_sql_views
from salesmart.sources.landing import STATUS_CHANGES, Sources, landed_table, read_landed
from salesmart.sources.layouts import ORDER_ITEMS
from salesmart.warehouse import database, jobs
from salesmart.warehouse.constraints import ConstraintError, constraint_report
from salesmart.warehouse.dimensions import (
    insert_missing_products,
    seed_channels,
    upsert_customers,
)
from salesmart.warehouse.gate import LoadBlockedError, strict_refresh
from salesmart.warehouse.guard import OrphanedSalesError
from salesmart.warehouse.incremental import (
    DELIVERY_LOG,
    DeliveryChangedError,
    apply_delivery,
)
from salesmart.warehouse.month_reload import reload_months
from salesmart.warehouse.schema import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    REJECTED_CUSTOMER_UPDATES,
    STAR_TABLES,
)
from salesmart.warehouse.status_merge import UNMATCHED_CHANGES, merge_status_changes
from salesmart.warehouse.stored import (
    WarehouseNotFoundError,
    StoredMart,
    read_star_table,
)
from tests.compare import assert_rows
from tests.shops import Shop, write_landed_file, build_tiny_shop

pytestmark = pytest.mark.side_by_side("tiny", "changing", "refreshed")

_SECOND_LOAD_DATE = date(2024, 6, 1)


def build_incremental_shop() -> Shop:
    """Build a shop whose second delivery covers every type of incremental change."""
    shop = Shop()
    for entity_id in (1, 2, 3):
        shop.customer(entity_id)
        shop.product(entity_id)
    for order_id, customer_id in ((1, 1), (2, 2), (3, 9), (4, 1), (5, 1)):
        shop.order(order_id, customer_id, f"2023-0{order_id}-15")
    for order_id, product_id in (
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (4, 3),
        (5, 1),
        (6, 1),
        (7, 1),
    ):
        shop.item(order_id, product_id)
    shop.customer(2, segment="VIP", load_date=_SECOND_LOAD_DATE)
    shop.customer(9, load_date=_SECOND_LOAD_DATE)
    shop.product(2, unit_cost="7", load_date=_SECOND_LOAD_DATE)
    shop.product(3, unit_cost=None, load_date=_SECOND_LOAD_DATE)
    shop.product(1, unit_cost="99", load_date=_SECOND_LOAD_DATE, row_no=1)
    shop.order(5, 1, "2023-06-15", "returned", load_date=_SECOND_LOAD_DATE)
    shop.order(6, 1, "2023-06-16", load_date=_SECOND_LOAD_DATE)
    shop.item(6, 2, load_date=_SECOND_LOAD_DATE)
    return shop


@pytest.fixture(scope="module")
def tiny(spark, tiny_dir):
    return Sources.read(spark, tiny_dir)


@pytest.fixture(scope="module")
def changing(spark, tmp_path_factory):
    return Sources.read(
        spark, build_incremental_shop().land(tmp_path_factory.mktemp("changing"))
    )


def read_as_dict(snapshot, table, key_col: str, value_col: str) -> dict:
    return dict(snapshot.read(table).select(key_col, value_col).collect())


def assert_tables_equal(left, right, tables=STAR_TABLES, but=()) -> None:
    for table in tables:
        assert_rows(
            left.read(table).drop(*but).collect(),
            right.read(table).drop(*but).collect(),
        )


def test_dim_date_pairs_iso_weeks_with_calendar_years(warehouse):
    dates_df = (
        warehouse.read(DIM_DATE)
        .filter("date_id in (20220101, 20241231)")
        .orderBy("date_id")
    )

    assert dates_df.collect() == [
        (20220101, date(2022, 1, 1), 1, 1, "January", 1, 2022, 52, "Saturday", True),
        (
            20241231,
            date(2024, 12, 31),
            31,
            12,
            "December",
            4,
            2024,
            1,
            "Tuesday",
            False,
        ),
    ]


def test_failed_initial_refresh_commits_nothing_and_rerun_succeeds(
    spark, store, tmp_path
):
    data_dir = build_tiny_shop().land(tmp_path / "landing")
    items_file = next(Path(data_dir).glob("src_order_items.parquet/*"))
    content = items_file.read_bytes()
    items_file.write_text("made up damage")

    with pytest.raises(Py4JJavaError):
        jobs.warehouse_full_refresh(spark, data_dir, store.root)
    assert store.snapshot().tables == {}
    for reader in (kpi_revenue_overview, jobs.warehouse_constraint_check):
        with pytest.raises(AnalysisException):
            reader(spark, store.root)

    items_file.write_bytes(content)
    jobs.warehouse_full_refresh(spark, data_dir, store.root)
    assert kpi_revenue_overview(spark, store.root).first().total_net_revenue == 482.4255
    check_results = jobs.warehouse_constraint_check(spark, store.root).collect()
    assert {row.violations for row in check_results} == {0}
    assert sum(row.constraint_kind == "foreign_key" for row in check_results) == 4


@pytest.mark.parametrize(
    ("job", "sales", "references"),
    [
        (jobs.dim_customer_build, 5, {"customer_id": 5}),
        (jobs.dim_product_build, 6, {"product_id": 6}),
        (jobs.dim_date_build, 7, {"date_id": 7}),
        (jobs.fact_sales_build, 2, {"date_id": 2, "customer_id": 2, "product_id": 1}),
    ],
)
def test_rejects_rebuild_that_would_orphan_sales(
    spark, warehouse, tmp_path, job, sales, references
):
    shop, version = Shop(), warehouse.version()
    for entity_id, order_date in ((1, "2022-01-01"), (7, "2025-05-05")):
        shop.customer(entity_id)
        shop.product(entity_id)
        shop.order(entity_id, entity_id, order_date)
        shop.item(entity_id, 1)
    shop.item(7, 7)

    with pytest.raises(OrphanedSalesError, match=next(iter(references))) as exc_info:
        job(spark, shop.land(tmp_path / "landing"), warehouse.root)

    assert (exc_info.value.sales, exc_info.value.references) == (sales, references)
    assert warehouse.version() == version


def test_guarded_writes_commit_only_when_no_sales_are_orphaned(spark, tmp_path):
    shop = build_tiny_shop()
    shop.customer(4, load_date="2024-08-01")
    shop.order(17, 4, "2024-08-01", load_date="2024-08-01")
    shop.order(18, 1, "2024-08-01", load_date="2024-08-01")
    for order_id in (17, 17, 18):
        shop.item(order_id, load_date="2024-08-01")

    assert_rows(
        jobs.warehouse_guarded_writes(spark, shop.land(tmp_path)).collect(),
        [
            (1, 3, False, 7, 3, 3, 9),
            (2, 0, True, 7, 4, 3, 9),
            (3, 0, True, 8, 4, 3, 12),
            (4, 2, False, 8, 4, 3, 12),
            (5, 0, True, 8, 4, 3, 12),
            (6, 3, False, 8, 4, 3, 12),
        ],
    )


def test_new_session_queries_tables_and_kpi_views_using_only_the_store(
    spark, warehouse_dir
):
    query = """
        SELECT channel_id, total_orders, (SELECT count(*) FROM fact_sales)
        FROM kpi_channel_revenue JOIN dim_channel USING (channel_name)
    """

    result = warehouse_sql_views(spark.newSession(), warehouse_dir, query=query)

    assert_rows(result.collect(), [(1, 2, 9), (2, 1, 9), (3, 1, 9)])


def test_order_lifecycle_applies_status_changes_by_timestamp_then_id(spark, tmp_path):
    shop = build_tiny_shop()
    shop.change(5, 10, "completed", "2021-12-30")
    shop.change(4, 10, "returned", "2021-12-31 23:30:00")
    shop.change(4, 10, "returned", "2021-12-31 23:30:00")
    shop.change(2, 10, "on_hold", "2022-02-01")
    shop.change(1, 10, "cancelled", "2022-02-01")
    shop.change(6, 11, None, "2022-02-01")

    orders = (
        jobs.fact_order_lifecycle(spark, shop.land(tmp_path))
        .orderBy("order_id")
        .collect()
    )

    assert [row.order_id for row in orders] == [10, 11, 12, 13, 14, 15]
    returned_on = date(2021, 12, 31)
    cancelled_on = date(2022, 2, 1)
    assert orders[0][3:] == (
        2,
        Decimal("228.4715"),
        "on_hold",
        3,
        returned_on,
        cancelled_on,
        -1,
    )
    assert orders[1][5:] == ("completed", 0, None, None, None)


def test_store_without_star_schema_raises_warehouse_not_found(store):
    with pytest.raises(WarehouseNotFoundError, match="fact_sales"):
        StoredMart.of(store.snapshot())


def test_seed_channels_rejects_constraint_violations(spark, store):
    kiosk = spark.sql(
        "SELECT 3 AS channel_id, 'kiosk' AS channel_name, 'mobile' AS channel_type"
    )

    with pytest.raises(
        ConstraintError, match="allowed_values.*unique"
    ), store.update() as txn:
        txn.replace(DIM_CHANNEL, kiosk)
        seed_channels(txn)

    assert store.version() == 0


def test_constraint_report_counts_every_violation_type(warehouse):
    with warehouse.update() as txn:
        sale_df = txn.read(FACT_SALES).filter("sale_id = 1")
        txn.append(
            FACT_SALES, sale_df.selectExpr("* except (status)", "null as status")
        )
        customers_df = txn.read(DIM_CUSTOMER).filter("customer_id != 2")
        txn.replace(DIM_CUSTOMER, customers_df.replace("Online", "VIP"))

    assert_rows(
        constraint_report(txn).filter("violations > 0").collect(),
        [
            ("dim_customer", "allowed_values", "segment", 1),
            ("fact_sales", "not_null", "status", 1),
            ("fact_sales", "unique", "sale_id", 1),
            ("fact_sales", "foreign_key", "customer_id", 3),
        ],
    )


def test_strict_refresh_allows_orphan_items_and_blocks_other_violations(
    store, tiny, changing
):
    report_df = strict_refresh(store, tiny)
    assert_rows(
        report_df.filter("violations > 0").collect(), [("item_orphan", 1, False)]
    )

    blocking_rules_df = strict_refresh(store, changing).filter("blocks_load")
    assert {row.rule for row in blocking_rules_df.collect()} == {
        "cost_missing",
        "segment_invalid",
    }
    assert (store.version(), store.read(FACT_SALES).count()) == (1, 9)


@pytest.mark.parametrize(
    ("fault", "complaint"),
    [
        ({"quantity": "two"}, "ill_formed quantity"),
        ({"product_id": 404}, "product_unknown"),
    ],
)
def test_strict_csv_load_fails_on_invalid_record(
    spark, warehouse, tmp_path, fault, complaint
):
    shop = build_tiny_shop()
    version = warehouse.version()
    shop.item(10, **fault)

    with pytest.raises(LoadBlockedError, match=complaint):
        jobs.csv_to_warehouse_load(
            spark, shop.write_csv_files(tmp_path), warehouse.root, True
        )

    assert warehouse.version() == version


def test_dimension_merge_is_idempotent(warehouse, changing):
    def merge_dimensions():
        with warehouse.update() as txn:
            upsert_customers(txn, changing.customers)
            insert_missing_products(txn, changing.products)
        return txn

    first = merge_dimensions()
    second = merge_dimensions()

    assert_tables_equal(
        first, second, [DIM_CUSTOMER, DIM_PRODUCT, REJECTED_CUSTOMER_UPDATES]
    )
    assert read_as_dict(
        second, REJECTED_CUSTOMER_UPDATES, "customer_id", "segment"
    ) == {2: "VIP"}


def test_incremental_load_writes_only_changed_rows(spark, store, tmp_path):
    shop = Shop()
    for entity_id in range(1, 601):
        shop.customer(entity_id)
        shop.product(entity_id)
        shop.order(entity_id, entity_id, f"2023-{entity_id % 12 + 1:02}-15")
        shop.item(entity_id, entity_id)
        shop.item(entity_id, 7 if entity_id <= 12 else 9999)
    shop.product(7, unit_cost="5", load_date=_SECOND_LOAD_DATE)
    shop.customer(100, segment="VIP", load_date=_SECOND_LOAD_DATE)
    shop.item(200, 200, load_date=_SECOND_LOAD_DATE)
    sources = Sources.read(spark, shop.land(tmp_path / "landing"))
    apply_delivery(store, 1, sources.delivered(before=_SECOND_LOAD_DATE))
    existing_files = set(Path(store.root).rglob("*.parquet"))

    apply_delivery(store, 2, sources.delivered(since=_SECOND_LOAD_DATE))

    new_files = set(Path(store.root).rglob("*.parquet")) - existing_files
    # Expect 15 sales (13 cost updates, one delete, one insert), one product, one customer in
    # two tables, that customer's two rejected items, and two delivery log rows.
    assert (
        sum(pq.read_metadata(path).num_rows for path in new_files) == 15 + 1 + 2 + 2 + 2
    )
    assert sorted(store.read(DELIVERY_LOG).collect())[1] == (
        2,
        612,
        1,
        1,
        6120,
        612 * 6 - 13,
    )


def test_late_arriving_rows_load_in_last_step_but_fail_in_earlier_steps(
    spark, store, tmp_path
):
    shop = build_tiny_shop()
    data_dir = shop.land(tmp_path / "landing")

    def run_load() -> list:
        steps = jobs.fact_incremental_load(
            spark, data_dir, store.root, [_SECOND_LOAD_DATE]
        ).collect()
        return [row[:4] for row in steps]

    assert run_load() == [(1, 9, 9, 0), (2, 9, 0, 0)]
    write_landed_file(
        data_dir, landed_table(ORDER_ITEMS), [shop.item(10, load_date="2025-01-01")]
    )
    assert run_load() == run_load() == [(1, 9, 9, 0), (2, 10, 1, 0)]
    write_landed_file(
        data_dir, landed_table(ORDER_ITEMS), [shop.item(10, load_date="2020-01-01")]
    )
    with pytest.raises(DeliveryChangedError, match="step 1"):
        run_load()


def test_reload_overwrites_only_selected_months_and_is_idempotent(
    spark, warehouse, tmp_path
):
    shop = build_tiny_shop()
    shop.customer(4)
    shop.order(11, 4, "2022-01-04")
    shop.order(13, 1, None)
    shop.item(10)
    sources = Sources.read(spark, shop.land(tmp_path / "landing"))
    before = warehouse.snapshot()

    reload_months(warehouse, sources, [202201, 202312])
    after = warehouse.snapshot()
    reload_months(warehouse, sources, [202201, 202312])

    assert_tables_equal(warehouse.snapshot(), after)
    date_ids = read_as_dict(after, FACT_SALES, "sale_id", "date_id")
    assert sorted(date_ids) == [1, 2, 3, 4, 5, 8, 9, 10]
    assert date_ids[3] == 20220104 and date_ids[3] in read_as_dict(
        after, DIM_DATE, "date_id", "day"
    )
    assert after.read(DIM_CUSTOMER).count() == 4
    unchanged_paths = set(after.paths(FACT_SALES)) & set(before.paths(FACT_SALES))
    assert [path[-6:] for path in unchanged_paths] == ["202412"]


def test_latest_status_takes_precedence_across_merges(spark, warehouse, tmp_path):
    def merge_messages(dir_name: str, *messages) -> None:
        shop = Shop()
        for message in messages:
            shop.change(*message)
        changes_df = read_landed(spark, shop.land(tmp_path / dir_name), STATUS_CHANGES)
        merge_status_changes(warehouse, changes_df)

    before = warehouse.snapshot()
    messages = [(2, 10, "returned", "2022-02-02"), (3, 77, "returned", "2022-02-02")]
    merge_messages("first", *messages)
    after_first_merge = warehouse.snapshot()
    merge_messages("second", *messages, (9, 10, "cancelled", "2022-02-01"))

    assert warehouse.snapshot().paths(FACT_SALES) == after_first_merge.paths(FACT_SALES)
    assert (
        read_as_dict(after_first_merge, FACT_SALES, "order_id", "status")[10]
        == "returned"
    )
    assert_tables_equal(after_first_merge, before, [FACT_SALES], but=["status"])
    assert [row.order_id for row in warehouse.read(UNMATCHED_CHANGES).collect()] == [77]


def test_incremental_load_does_not_duplicate_reloaded_sales(spark, warehouse, tmp_path):
    shop = build_tiny_shop()
    shop.order(20, 1, "2022-01-05", load_date=_SECOND_LOAD_DATE)
    shop.item(20, load_date=_SECOND_LOAD_DATE)
    shop.order(13, 1, "2022-01-06", load_date=_SECOND_LOAD_DATE)
    sources = Sources.read(spark, shop.land(tmp_path / "landing"))

    reload_months(warehouse, sources, [202201])
    apply_delivery(warehouse, 1, sources.delivered(since=_SECOND_LOAD_DATE))

    items = warehouse.read(FACT_SALES).select("order_item_id", "sale_id").collect()
    assert_rows(items, [*zip(range(1, 10), range(1, 10)), (11, 12)])


def test_incremental_load_and_reload_preserve_merged_status(spark, warehouse, tmp_path):
    shop = build_tiny_shop()
    shop.change(1, 10, "returned", "2022-02-02")
    shop.product(1, unit_cost="70", load_date=_SECOND_LOAD_DATE)
    data_dir = shop.land(tmp_path / "landing")
    sources = Sources.read(spark, data_dir)

    def get_statuses() -> list[str]:
        return [
            row.status
            for row in warehouse.read(FACT_SALES).filter("order_id = 10").collect()
        ]

    merge_status_changes(warehouse, read_landed(spark, data_dir, STATUS_CHANGES))
    apply_delivery(warehouse, 1, sources.delivered(since=_SECOND_LOAD_DATE))
    assert get_statuses() == ["returned", "returned"]
    reload_months(warehouse, sources, [202201])
    assert get_statuses() == ["returned", "returned"]


def test_sale_ids_are_stable_across_reruns(spark, store, tmp_path):
    data_dir = build_incremental_shop().land(tmp_path / "landing")

    first, second = (
        jobs.sale_id_continuation(spark, data_dir, store.root, _SECOND_LOAD_DATE)
        for _ in "12"
    )

    assert_rows(first.collect(), second.collect())
    assert sorted(row.sale_id for row in second.collect()) == [1, 3, 5, 6, 7, 8]


def test_database_publish_upserts_star_schema_atomically(spark, warehouse, tmp_path):
    target = database.embedded_database(spark, str(tmp_path / "database"))

    def assert_published(snapshot, tables) -> None:
        for table in tables:
            published_df = spark.read.jdbc(target.url, table.name)
            assert_rows(
                published_df.collect(), read_star_table(snapshot, table).collect()
            )

    with warehouse.update() as invalid_txn:
        valid_fact_df = invalid_txn.read(FACT_SALES)
        invalid_txn.replace(FACT_SALES, valid_fact_df.replace(3, 404, "product_id"))
    with pytest.raises(Py4JJavaError, match="constraint"):
        database.publish_to_database(invalid_txn, target)

    with warehouse.update() as valid_txn:
        valid_txn.replace(FACT_SALES, valid_fact_df)
    database.publish_to_database(valid_txn, target)
    with warehouse.update() as rename_txn:
        rename_txn.replace(
            DIM_CUSTOMER, rename_txn.read(DIM_CUSTOMER).replace("Lima", "Cusco")
        )
    database.publish_to_database(rename_txn, target)
    assert_published(rename_txn, STAR_TABLES)

    with pytest.raises(Py4JJavaError, match="constraint"):
        database.publish_to_database(invalid_txn, target)
    assert_published(rename_txn, [DIM_CUSTOMER, FACT_SALES])


def test_database_publish_deletes_stale_sales_and_rejects_oversized_text(
    spark, warehouse, tmp_path
):
    shop = Shop()
    shop.customer(1)
    shop.product(1)
    shop.order(1)
    shop.item(1)

    def publish(data_dir: str, **options) -> dict:
        counts_df = jobs.warehouse_database_publish(
            spark, data_dir, warehouse.root, **options
        )
        return dict(counts_df.collect())

    assert publish(warehouse.root)["fact_sales"] == 9
    row_counts = publish(shop.land(tmp_path / "small"), keep_parents=True)
    assert (row_counts["fact_sales"], row_counts["dim_customer"]) == (1, 3)
    assert publish(warehouse.root)["dim_customer"] == 1
    shop.product(1, "x" * 100_000)
    with pytest.raises(database.TextTooLongError, match="product_name holds 100000"):
        publish(shop.land(tmp_path / "long"))


def test_database_publish_deduplicates_rows_staged_by_task_retries(
    spark, warehouse_dir, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.jdbc

    def write_twice(writer, url, table, properties):
        for _ in range(2):
            original_write(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    counts_df = jobs.warehouse_database_publish(spark, warehouse_dir, str(tmp_path))

    assert dict(counts_df.collect())["fact_sales"] == 9
