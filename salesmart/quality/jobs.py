"""Data quality jobs for the sources. Findings never cause a job to fail.

``data_dir`` is the landing folder or a warehouse that was loaded from CSV. The last three jobs need
load dates, which are only available in the landing folder.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.current import CurrentRecords
from salesmart.plans.sales import validate_items, refused_items
from salesmart.quality import amounts, deliveries, links, values
from salesmart.sources.csv_records import open_sources
from salesmart.sources.landing import Sources, read_source
from salesmart.sources.layouts import ORDERS
from salesmart.storage.store import Store
from salesmart.warehouse.schema import REJECTED_ITEMS

log = logging.getLogger(__name__)


def orphan_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and count the order items that a load skips because their order is missing."""
    orphans = links.find_orphan_items(open_sources(spark, data_dir))
    saved_df = Store(spark, output_dir).save("orphan_items", orphans)
    log.info("%d order items have no order and are skipped", saved_df.count())
    return saved_df


def fact_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every order item rejected from the fact table, with its first failed rule."""
    sources = open_sources(spark, data_dir)
    rejected = refused_items(
        validate_items(sources.order_items, CurrentRecords.of(sources))
    )
    saved_df = Store(spark, output_dir).save(
        REJECTED_ITEMS.name, REJECTED_ITEMS.conform(rejected)
    )
    return saved_df.select(
        "row_no", "order_item_id", "order_id", "product_id", "reason"
    )


def required_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in each source column that feeds a required warehouse column."""
    return values.count_missing_values(open_sources(spark, data_dir))


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid segments, statuses and channels, and whether they remain in current records."""
    return values.find_invalid_values(open_sources(spark, data_dir))


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids, distinguishing exact duplicates from conflicting rows."""
    return values.find_duplicate_ids(open_sources(spark, data_dir))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys with no matching dimension row, with the number of fact rows affected."""
    return links.find_missing_dimension_keys(open_sources(spark, data_dir))


def defaulted_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown channels and products whose lookups fall back to a default."""
    return links.find_defaulted_values(open_sources(spark, data_dir))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose source total does not reconcile with their items."""
    return amounts.find_unreconciled_orders(open_sources(spark, data_dir))


def line_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order items whose source subtotal differs from net revenue by more than a cent."""
    return amounts.find_subtotal_mismatches(open_sources(spark, data_dir).order_items)


def repeated_item_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate order items overstate each month's revenue."""
    return amounts.overstated_revenue(open_sources(spark, data_dir))


def list_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which a product was sold at a price other than its list price."""
    return amounts.find_list_price_mismatches(Sources.read(spark, data_dir))


def revenue_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each load month's revenue into completed, not completed and rejected by reason."""
    return deliveries.revenue_by_outcome(Sources.read(spark, data_dir))


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival lag of each month's orders, to decide when a month can be closed."""
    return deliveries.order_lags(read_source(spark, data_dir, ORDERS))
