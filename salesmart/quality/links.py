"""Referential integrity checks from order items to orders, customers, dates and products."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.domain import CHANNEL_NAMES
from salesmart.functions.money import LINE_GROSS, total
from salesmart.operators.frames import explode_rows
from salesmart.operators.joins import lookup
from salesmart.plans.current import CurrentRecords, current_orders
from salesmart.plans.sales import breaks, items_with_products, orders_with_customers
from salesmart.sources.landing import Sources


def find_orphan_items(sources: Sources) -> DataFrame:
    """Return items whose ``order_id`` is null or matches no order, with their gross revenue."""
    order_ids = sources.orders.select("order_id").distinct()
    return lookup(
        sources.order_items, order_ids, "order_id", how="left_anti"
    ).selectExpr(
        "row_no",
        "order_item_id",
        "order_id",
        "product_id",
        "load_date",
        f"{LINE_GROSS} as gross_revenue",
    )


def _explode_violations(
    items: DataFrame, checks: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Return one row per item and check whose ``applies`` is true, running all checks in one pass."""
    failing_items = items.filter(F.greatest(*(check["applies"] for check in checks)))
    return failing_items.select("*", explode_rows(checks)).filter("applies")


def find_missing_dimension_keys(sources: Sources) -> DataFrame:
    """Return foreign keys with no matching dimension row, for items that have an order.

    ``in_source`` distinguishes a rejected customer or product from one missing from the source.
    """
    current = CurrentRecords.of(sources)
    # An order's items with valid products are equivalent here, so aggregate them before the join.
    grouped_items = items_with_products(sources.order_items, current).groupBy(
        "order_id",
        "product_known",
        breaks("no_cost").alias("product_fails"),
        F.when(breaks("no_cost"), F.col("product_id")).alias("failing_product"),
    )
    candidates = lookup(
        grouped_items.count(), orders_with_customers(current), "order_id"
    )
    checks = [
        {
            "dimension": "customer",
            "applies": breaks("bad_segment"),
            "missing_key": F.col("customer_id"),
            "known": ~breaks("no_customer"),
        },
        {
            "dimension": "product",
            "applies": F.col("product_fails"),
            "missing_key": F.col("failing_product"),
            "known": ~breaks("no_product"),
        },
        {
            "dimension": "date",
            "applies": breaks("no_date"),
            "missing_key": None,
            "known": False,
        },
    ]
    return (
        _explode_violations(candidates, checks)
        .groupBy("dimension", "missing_key")
        .agg(
            F.sum("count").alias("fact_rows"),
            F.count_distinct("order_id").alias("total_orders"),
            F.bool_or("known").alias("in_source"),
        )
    )


def find_defaulted_values(sources: Sources) -> DataFrame:
    """Summarize items that have an order but an unknown channel or product, per unknown value."""
    orders = current_orders(sources.orders).select("order_id", "channel")
    products = (
        sources.products.select("product_id")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    items = lookup(sources.order_items, products, "product_id", how="left")
    checks = [
        {
            "lookup": "channel",
            "applies": F.isnull("channel") | ~F.col("channel").isin(*CHANNEL_NAMES),
            "source_value": F.col("channel"),
        },
        {
            "lookup": "unit_cost",
            "applies": F.isnull("known"),
            "source_value": F.col("product_id").cast("string"),
        },
    ]
    return (
        _explode_violations(lookup(items, orders, "order_id"), checks)
        .groupBy("lookup", "source_value")
        .agg(
            F.count("*").alias("item_rows"),
            F.count_distinct("order_id").alias("total_orders"),
            total(LINE_GROSS).alias("gross_revenue"),
        )
    )
