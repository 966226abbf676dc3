"""Jobs that load and maintain the warehouse.

Each job reads the landing directory ``data_dir``, publishes its tables to the store at
``output_dir`` and returns rows read back from that store. If ``output_dir`` is omitted, a temporary
store in the session's checkpoint directory is used. Jobs that merge newer data into older data
split the landed rows by ``load_date``. A write that would orphan a stored sale from its date,
customer, product or channel is rejected entirely.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.mart import LandedMart
from salesmart.sources.csv_files import parse_landed_files, read_csv_records
from salesmart.sources.landing import (
    CSV_FILES,
    STATUS_CHANGES,
    Sources,
    read_landed,
    read_source,
)
from salesmart.sources.layouts import CUSTOMERS, ORDERS, PRODUCTS
from salesmart.storage.store import Store
from salesmart.warehouse import audit, database, dimensions, fact
from salesmart.warehouse.constraints import constraint_report
from salesmart.warehouse.flat import flat_sales
from salesmart.warehouse.gate import refuse_faulty_records, strict_refresh
from salesmart.warehouse.guard import (
    guarded_update,
    rebuild_tables,
    run_guarded_write_drill,
)
from salesmart.warehouse.history import customer_versions
from salesmart.warehouse.incremental import DELIVERY_LOG, apply_delivery
from salesmart.warehouse.lifecycle import FACT_ORDERS, order_lifecycles
from salesmart.warehouse.month_reload import month_totals, reload_months
from salesmart.warehouse.refresh import (
    Progress,
    build_star,
    published_or_refreshed,
    refresh,
    refresh_from_csv,
    rehearse_restart,
)
from salesmart.warehouse.schema import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    StarTable,
)
from salesmart.warehouse.status_merge import merge_status_changes
from salesmart.warehouse.stored import open_mart, read_star_table

log = logging.getLogger(__name__)


def _rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: StarTable
) -> DataFrame:
    source_reader = partial(read_source, spark, data_dir)
    return read_star_table(
        rebuild_tables(Store(spark, output_dir), [table], source_reader), table
    )


def dim_date_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the date dimension with one row per distinct date in the order rows."""
    return _rebuild(spark, data_dir, output_dir, DIM_DATE)


def dim_customer_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dimension from each customer's latest row; quarantine invalid-segment rows."""
    return _rebuild(spark, data_dir, output_dir, DIM_CUSTOMER)


def dim_product_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dimension from each product's latest row; quarantine rows without a cost."""
    return _rebuild(spark, data_dir, output_dir, DIM_PRODUCT)


def dim_channel_seed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the channel dimension and count orders mapped to each channel by name or by default."""
    with Store(spark, output_dir).update() as draft:
        dimensions.seed_channels(draft)
    return dimensions.channel_usage(
        draft.read(DIM_CHANNEL), read_source(spark, data_dir, ORDERS)
    )


def fact_sales_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the sales fact table with gapless ids; quarantine items that are not valid sales."""
    return _rebuild(spark, data_dir, output_dir, FACT_SALES)


def fact_order_lifecycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an order-grain fact table with each order's value, current status and return date."""
    mart = LandedMart.of(Sources.read(spark, data_dir))
    changes = read_landed(spark, data_dir, STATUS_CHANGES)
    with Store(spark, output_dir).update() as draft:
        draft.replace(FACT_ORDERS, order_lifecycles(mart, changes))
    return draft.read(FACT_ORDERS)


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    progress: Progress = log.info,
) -> DataFrame:
    """Rebuild and overwrite the whole warehouse, and return the fact table's control totals.

    Nothing is published until all writes finish. ``progress`` is called for each stage.
    """
    refreshed = refresh(
        Store(spark, output_dir), Sources.read(spark, data_dir), progress
    )
    return fact.control_totals(refreshed.read(FACT_SALES))


def csv_to_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the whole warehouse from a directory of CSV sources and return each table's totals.

    Invalid records are quarantined. With ``strict``, they fail the load and nothing is changed.
    """
    records = read_csv_records(spark, data_dir)
    validator = refuse_faulty_records if strict else None
    return audit.table_totals(
        refresh_from_csv(Store(spark, output_dir), records, validator)
    )


def csv_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from landed CSV files, one per row, and return each table's totals.

    Files missing a required header field are skipped and listed in the ``files`` subdirectory.
    """
    store = Store(spark, output_dir)
    parsed = parse_landed_files(read_landed(spark, data_dir, CSV_FILES))
    store.beside("files").save("incomplete_headers", parsed.incomplete_headers)
    return audit.table_totals(refresh_from_csv(store, parsed.records))


def warehouse_refresh_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recovery drill: abort a refresh before the fact load, rerun it, and count rows and keys."""
    store = Store(spark, output_dir)
    rehearse_restart(partial(warehouse_full_refresh, spark, data_dir, store.root))
    return audit.key_counts(store.snapshot())


def warehouse_guarded_writes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Integrity drill: mix tables from before and after ``cutoff`` and report which writes fail.

    Runs against a separate warehouse in the ``guard_drill`` subdirectory.
    """
    store = Store(spark, output_dir).beside("guard_drill")
    sources = Sources.read(spark, data_dir)
    return run_guarded_write_drill(store, sources.delivered(before=cutoff), sources)


def strict_load_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse only if the sources pass validation, and report any violations."""
    return strict_refresh(Store(spark, output_dir), Sources.read(spark, data_dir))


def load_row_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the expected extract, transform and load row counts without running the load.

    A refresh writes the same counts to ``load_audit``, computed from its output tables.
    """
    counts = audit.expected_counts(Sources.read(spark, data_dir))
    return Store(spark, output_dir).save("source_audit", counts)


def warehouse_constraint_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check all declared constraints, building the warehouse first if given a landing directory."""
    return constraint_report(published_or_refreshed(Store(spark, output_dir), data_dir))


def warehouse_database_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_parents: bool = False,
) -> DataFrame:
    """Load the warehouse into a SQL database and return the database's row counts.

    Given a landing directory, the warehouse is built first. ``spark.salesmart.database.url`` sets
    the target; if it is unset, a single-process session uses an embedded database in the store.
    After the load, the database contains exactly the warehouse's rows, except that ``keep_parents``
    retains any extra dimension rows.
    """
    store = Store(spark, output_dir)
    target = database.configured_database(spark)
    if target is None:
        target = database.embedded_database(spark, f"{store.root}/database")
    database.publish_to_database(
        published_or_refreshed(store, data_dir), target, keep_parents
    )
    return database.database_row_counts(spark, target)


def sales_flat_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized table of all sales with the attributes of all four dimensions."""
    return Store(spark, output_dir).save(
        "flat_sales", flat_sales(open_mart(spark, data_dir))
    )


def dim_customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's city and segment."""
    versions = customer_versions(read_source(spark, data_dir, CUSTOMERS))
    return Store(spark, output_dir).save("customer_history", versions)


def dim_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Upsert customers delivered on or after ``cutoff`` into the dimension and report the changes.

    If the dimension does not exist, it is first built from the rows before ``cutoff``.
    """
    store = Store(spark, output_dir)
    customers = read_source(spark, data_dir, CUSTOMERS)
    if not store.has(DIM_CUSTOMER):
        with guarded_update(store) as initial:
            dimensions.upsert_customers(
                initial, customers.filter(F.col("load_date") < cutoff)
            )
    with store.update() as draft:
        before = draft.read(DIM_CUSTOMER)
        dimensions.upsert_customers(
            draft, customers.filter(F.col("load_date") >= cutoff)
        )
    return dimensions.customer_actions(before, draft.read(DIM_CUSTOMER))


def dim_product_insert_missing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Insert the first row of each new product delivered on or after ``cutoff`` into the dimension.

    If the dimension does not exist, it is first built from the rows before ``cutoff``.
    """
    store = Store(spark, output_dir)
    products = read_source(spark, data_dir, PRODUCTS)
    incoming = products.filter(F.col("load_date") >= cutoff)
    if not store.has(DIM_PRODUCT):
        with guarded_update(store) as initial:
            dimensions.insert_missing_products(
                initial, products.filter(F.col("load_date") < cutoff)
            )
    with store.update() as draft:
        before = draft.read(DIM_PRODUCT)
        dimensions.insert_missing_products(draft, incoming)
    return dimensions.product_insertions(before, draft.read(DIM_PRODUCT), incoming)


def fact_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2024, 10, 1), date(2024, 11, 1), date(2024, 12, 1)),
    first_step: int = 1,
) -> DataFrame:
    """Load the sources incrementally, resuming after an interruption, and return the delivery log.

    ``cutoffs`` splits the landed rows into deliveries numbered from ``first_step``. Completed steps
    are skipped unless new rows have landed for them: the most recent step loads those rows, while
    an earlier step fails. To load a later delivery from its own directory, pass empty ``cutoffs``
    and a new step number.
    """
    store = Store(spark, output_dir)
    sources = Sources.read(spark, data_dir)
    for step, (since, before) in enumerate(
        pairwise([None, *cutoffs, None]), start=first_step
    ):
        apply_delivery(store, step, sources.delivered(since=since, before=before))
    return store.read(DELIVERY_LOG).orderBy("step")


def fact_status_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge status changes into the fact table, building it if missing, and report transitions."""
    store = Store(spark, output_dir)
    if not store.has(FACT_SALES):
        fact_sales_build(spark, data_dir, store.root)
    return merge_status_changes(store, read_landed(spark, data_dir, STATUS_CHANGES))


def fact_month_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 12, 1),
    months: Sequence[int] = (202410, 202411),
) -> DataFrame:
    """Reload the given months of the fact from all landed rows and return every month's totals.

    If the warehouse does not exist, it is first built from the rows delivered before ``cutoff``.
    """
    store = Store(spark, output_dir)
    sources = Sources.read(spark, data_dir)
    if not store.has(FACT_SALES):
        with store.update() as initial:
            build_star(initial, sources.delivered(before=cutoff))
    reload_months(store, sources, months)
    return month_totals(store.read(FACT_SALES), months)


def sale_id_continuation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Assign stable, never-reused ids to sales delivered before ``cutoff``, then to all sales."""
    store = Store(spark, output_dir).beside("sale_ids")
    sources = Sources.read(spark, data_dir)
    with store.update(from_empty=True) as initial:
        fact.update_sale_ids(
            initial, LandedMart.of(sources.delivered(before=cutoff)).sales()
        )
    with store.update() as draft:
        fact.update_sale_ids(draft, LandedMart.of(sources).sales())
    is_new = F.col("sale_id") > initial.marks[fact.HIGHEST_SALE_ID]
    return draft.read(fact.SALE_IDS).withColumn("is_new", is_new)
