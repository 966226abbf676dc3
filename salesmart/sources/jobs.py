"""Jobs that read and write the sources as CSV.

For ingestion, ``data_dir`` contains the four CSV files or the landed table ``csv_records``. Results
are published to the store at ``output_dir``, or by default to the session's checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.csv_export import export_sources, read_export
from salesmart.sources.csv_files import read_csv_records
from salesmart.sources.csv_records import (
    REJECTED_RECORDS,
    accepted_table,
    ingest_records,
    rejected_records,
)
from salesmart.sources.landing import Sources
from salesmart.sources.layouts import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SourceLayout,
)
from salesmart.storage.store import Store


def _extract(
    spark: SparkSession, data_dir: str, output_dir: str | None, layout: SourceLayout
) -> DataFrame:
    with Store(spark, output_dir).beside(layout.name).update(from_empty=True) as draft:
        ingest_records(draft, read_csv_records(spark, data_dir, [layout]), [layout])
    return draft.read(accepted_table(layout))


def csv_extract_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse customer records, leaving text fields unchanged, and quarantine invalid records."""
    return _extract(spark, data_dir, output_dir, CUSTOMERS)


def csv_extract_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse product records with exact decimal prices and costs, and quarantine invalid records."""
    return _extract(spark, data_dir, output_dir, PRODUCTS)


def csv_extract_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse order records, requiring valid yyyy-MM-dd dates, and quarantine invalid records."""
    return _extract(spark, data_dir, output_dir, ORDERS)


def csv_extract_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse order item records with exact decimal amounts, and quarantine invalid records."""
    return _extract(spark, data_dir, output_dir, ORDER_ITEMS)


def csv_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every rejected record with its first error, so that the source data can be fixed."""
    rejected = rejected_records(read_csv_records(spark, data_dir))
    return Store(spark, output_dir).save(REJECTED_RECORDS.name, rejected)


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four landed sources as CSV, and return the customers as read from the export."""
    export_dir = export_sources(Store(spark, output_dir), Sources.read(spark, data_dir))
    return read_export(spark, export_dir, CUSTOMERS)
