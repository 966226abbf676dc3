"""Checks that reconcile source amounts with the amounts computed by the warehouse."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import year_and_month
from salesmart.functions.money import (
    LINE_AMOUNT,
    LINE_NET,
    TOTAL_AMOUNT,
    percent,
    sum_columns,
    total,
)
from salesmart.operators.joins import lookup
from salesmart.plans.current import current_orders
from salesmart.plans.mart import LandedMart
from salesmart.sources.landing import Sources
from salesmart.warehouse.history import join_as_of_order_date

# Source amounts are in whole cents, so each line may have a rounding error of this much.
TOLERANCE_PER_LINE = Decimal("0.01")

_CENTS = "decimal(38,2)"


def find_unreconciled_orders(sources: Sources) -> DataFrame:
    """Return current orders whose total cannot be reconciled with their items, with the reason."""
    line_amount = F.expr(f"round({LINE_NET}, 2)")
    line_totals = sources.order_items.groupBy("order_id").agg(
        F.count("*").alias("item_rows"),
        F.when(F.count(line_amount) == F.count("*"), F.sum(line_amount))
        .cast(_CENTS)
        .alias("lines_total"),
    )
    difference = (F.col("order_total") - F.col("lines_total")).cast(_CENTS)
    finding = (
        F.when(F.isnull("item_rows"), "no_items")
        .when(F.isnull("lines_total"), "incomplete_items")
        .when(F.isnull("order_total"), "no_total")
        .when(F.abs(difference) > F.col("item_rows") * TOLERANCE_PER_LINE, "mismatch")
    )
    comparison = current_orders(sources.orders).join(line_totals, "order_id", "left")
    return comparison.select(
        "order_id",
        finding.alias("finding"),
        F.coalesce("item_rows", F.lit(0)).alias("item_rows"),
        "order_total",
        "lines_total",
        difference.alias("difference"),
    ).filter("finding is not null")


def find_subtotal_mismatches(items: DataFrame) -> DataFrame:
    """Return priced items whose subtotal is missing or differs from their net revenue."""
    comparison = items.filter(
        "quantity is not null and unit_price is not null"
    ).selectExpr(
        "row_no",
        "order_item_id",
        "order_id",
        "subtotal",
        f"{LINE_NET} as net_revenue",
        f"cast(subtotal - {LINE_NET} as {LINE_AMOUNT}) as difference",
    )
    return comparison.filter(
        F.isnull("subtotal") | (F.abs("difference") > TOLERANCE_PER_LINE)
    )


def find_list_price_mismatches(sources: Sources) -> DataFrame:
    """Return products and dates where a sale of any status differs from the as-of list price."""
    sales = LandedMart.of(sources).sales()
    daily_sales = sales.groupBy("product_id", "order_date").agg(
        F.count("*").alias("sale_rows"),
        F.min("unit_price").alias("lowest_price"),
        F.max("unit_price").alias("highest_price"),
        *sum_columns("quantity", "gross_revenue"),
    )
    list_prices = sources.products.filter("unit_price is not null")
    comparison = join_as_of_order_date(
        daily_sales, list_prices, "product_id", "unit_price", "list_price"
    )
    return comparison.filter(
        "lowest_price != list_price or highest_price != list_price"
    ).selectExpr(
        "product_id",
        "order_date",
        "list_price",
        "sale_rows",
        "lowest_price",
        "highest_price",
        f"cast(gross_revenue - quantity * list_price as {TOTAL_AMOUNT}) as gross_over_list",
    )


def overstated_revenue(sources: Sources) -> DataFrame:
    """Return the monthly count and revenue of completed sales superseded by a later duplicate."""
    duplicates = (
        sources.order_items.groupBy("order_item_id")
        .agg(F.count("*").alias("copies"), F.max("row_no").alias("last_row_no"))
        .filter("copies > 1")
    )
    sales = LandedMart.of(sources).completed().sales()
    is_superseded = F.col("row_no") < F.col("last_row_no")
    monthly_totals = (
        lookup(sales, duplicates, "order_item_id", how="left")
        .groupBy(*year_and_month("order_date"))
        .agg(
            F.count("*").alias("sale_rows"),
            total("net_revenue").alias("net_revenue"),
            F.count_if(is_superseded).alias("surplus_rows"),
            total("net_revenue", where=is_superseded).alias("surplus_net"),
        )
    )
    deduplicated_net = F.col("net_revenue") - F.col("surplus_net")
    return monthly_totals.withColumn(
        "overstated_pct", percent("surplus_net", deduplicated_net)
    )
