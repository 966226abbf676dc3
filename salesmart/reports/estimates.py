"""Approximate metrics for dashboards, computed from bounded-size sketches."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import year_and_month
from salesmart.functions.money import sum_columns
from salesmart.operators.frames import explode_rows
from salesmart.operators.heavy_keys import find_heavy_keys
from salesmart.plans.mart import Mart
from salesmart.storage.scratch import materialize

# 2**14 HyperLogLog registers take at most 16 kB and have a standard error of 0.8 %.
_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
PERCENTILES = (10, 50, 90, 95, 99)

HEAVY_HITTER_SHARE = Fraction(1, 200)


def monthly_sketches(mart: Mart) -> DataFrame:
    """Count completed sales per month and build HLL sketches of their customer and order ids."""
    amounts = mart.completed().amounts()
    return amounts.groupBy(*year_and_month("order_date")).agg(
        *sum_columns("sale_rows"),
        F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
        F.hll_sketch_agg("order_id", _SKETCH_BITS).alias("orders"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders by month, year and overall from monthly sketches."""

    def estimate_cardinality(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column)).alias(f"approx_{column}")

    level = (
        F.when(F.isnull("year"), "all")
        .when(F.isnull("month"), "year")
        .otherwise("month")
    )
    periods = sketches.rollup("year", "month").agg(
        *sum_columns("sale_rows"),
        estimate_cardinality("customers"),
        estimate_cardinality("orders"),
    )
    return periods.filter("sale_rows > 0").select(level.alias("level"), "*")


def order_value_quantiles(mart: Mart) -> DataFrame:
    """Estimate the ``PERCENTILES`` of completed order value per segment."""
    fractions = [percent / 100 for percent in PERCENTILES]
    orders = materialize(
        mart.completed().orders("segment").select("segment", "net_revenue")
    )
    estimates = orders.groupBy(F.col("segment").alias("of_segment")).agg(
        F.percentile_approx("net_revenue", fractions, _QUANTILE_ACCURACY).alias("found")
    )
    # The sketch stores doubles, so snap each estimate to the nearest exact order value. The
    # estimates are safe to broadcast: one row per allowed segment, plus one for the null segment.
    nearest_values = (
        F.expr(f"min_by(net_revenue, (abs(net_revenue - found[{i}]), net_revenue))")
        for i in range(len(PERCENTILES))
    )
    segments = (
        orders.join(F.broadcast(estimates), F.expr("segment <=> of_segment"))
        .groupBy("segment")
        .agg(F.count("*").alias("orders"), F.array(*nearest_values).alias("exact"))
    )
    quantiles = explode_rows(
        {
            "percentile": percent,
            "total_orders": F.col("orders"),
            "approx_value": F.get("exact", i),
        }
        for i, percent in enumerate(PERCENTILES)
    )
    return segments.select("segment", quantiles)


def heavy_hitter_products(
    items: DataFrame, min_share: Fraction = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find products that appear in at least ``min_share`` of the item rows with a product id."""
    return find_heavy_keys(items, "product_id", min_share).withColumnRenamed(
        "key_rows", "approx_rows"
    )
