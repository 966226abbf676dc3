"""Jobs that stream files from the landing folder ``data_dir`` into stored tables.

Each job processes all available files, stops and returns its stored result. When rerun with the
same ``output_dir``, it resumes where it stopped and reads only new files. Each job keeps its store
in its own subfolder. ``files_per_batch`` limits the micro-batch size.
"""

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.landing import (
    CSV_RECORDS,
    STATUS_CHANGES,
    Sources,
    landed_table,
    stream_landed,
)
from salesmart.sources.layouts import ORDER_ITEMS, ORDERS
from salesmart.storage.store import Store
from salesmart.streaming.csv_ingest import ingest_counts, ingest_stream
from salesmart.streaming.current_orders import CURRENT_ORDERS, upsert_order_stream
from salesmart.streaming.fact_load import load_item_stream
from salesmart.streaming.item_match import (
    ITEM_MATCHES,
    match_streams,
    get_current_matches,
)
from salesmart.streaming.monthly_revenue import monthly_revenue, track_monthly_revenue
from salesmart.streaming.sink import run_available_now
from salesmart.streaming.status_counts import STATUS_COUNTS, count_status_stream
from salesmart.streaming.trending import TRENDING_PRODUCTS, track_trending_products
from salesmart.warehouse.schema import FACT_SALES


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse or quarantine each landed CSV record exactly once; return outcome counts per source."""
    store = Store(spark, output_dir).beside("csv_ingest")
    run_available_now(
        ingest_stream(
            stream_landed(spark, data_dir, CSV_RECORDS, files_per_batch), store
        )
    )
    return ingest_counts(store.snapshot())


def stream_fact_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load or quarantine each landed order item exactly once; return the sales facts."""
    store = Store(spark, output_dir).beside("streamed_warehouse")
    items = stream_landed(spark, data_dir, landed_table(ORDER_ITEMS), files_per_batch)
    run_available_now(load_item_stream(items, Sources.read(spark, data_dir), store))
    foreign_keys = (parent.key for parent in FACT_SALES.parents)
    return store.read(FACT_SALES).select(
        "row_no", "order_id", *foreign_keys, "status", "net_revenue", "gross_margin"
    )


def stream_order_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert landed order rows, maintaining the latest row and a row count for each order."""
    store = Store(spark, output_dir).beside("current_orders")
    orders = stream_landed(spark, data_dir, landed_table(ORDERS), files_per_batch)
    run_available_now(upsert_order_stream(orders, store))
    return store.read(CURRENT_ORDERS).drop(CURRENT_ORDERS.partition_by)


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update monthly revenue as orders land or are returned, cancelled or redated."""
    store = Store(spark, output_dir).beside("monthly_revenue")
    orders = stream_landed(spark, data_dir, landed_table(ORDERS), files_per_batch)
    run_available_now(
        track_monthly_revenue(orders, Sources.read(spark, data_dir), store)
    )
    return monthly_revenue(store.snapshot())


def stream_status_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count deduplicated status messages per day and status, tracking late arrivals separately."""
    store = Store(spark, output_dir).beside("status_counts")
    changes = stream_landed(spark, data_dir, STATUS_CHANGES, files_per_batch)
    run_available_now(count_status_stream(changes, store))
    return store.read(STATUS_COUNTS)


def stream_trending_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the five most ordered products in each seven-day window of landed items."""
    store = Store(spark, output_dir).beside("trending_products")
    items = stream_landed(spark, data_dir, landed_table(ORDER_ITEMS), files_per_batch)
    run_available_now(track_trending_products(items, store))
    return store.read(TRENDING_PRODUCTS)


def stream_order_item_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    settled_only: bool = False,
) -> DataFrame:
    """Join items to the order rows that land within a week of them, and flag unmatched items.

    Recent items with no order yet count as unmatched, though a later run may still match them.
    With ``settled_only``, they are excluded until their one-week window closes.
    """
    store = Store(spark, output_dir).beside("item_matches")
    items = stream_landed(spark, data_dir, landed_table(ORDER_ITEMS), files_per_batch)
    orders = stream_landed(spark, data_dir, landed_table(ORDERS), files_per_batch)
    run_available_now(match_streams(items, orders, store))
    return (
        store.read(ITEM_MATCHES)
        if settled_only
        else get_current_matches(store.snapshot())
    )
