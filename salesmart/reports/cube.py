"""A cube of completed sales by year, channel, category and segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.channels import channel_name
from salesmart.functions.money import sum_columns
from salesmart.operators.sizing import task_count
from salesmart.plans.mart import Mart

# The bit that each dimension sets in ``grouping_level`` when it is rolled up.
LEVEL_BITS = {"year": 8, "channel_id": 4, "category": 2, "segment": 1}


def _add_rollup_rows(df: DataFrame, column: str) -> DataFrame:
    """Add a copy of each row with ``column`` nulled and its ``grouping_level`` bit set."""
    rollup_bit = F.col("left_out")
    exploded = df.withColumn("left_out", F.explode(F.lit([0, LEVEL_BITS[column]])))
    return exploded.withColumns(
        {
            column: F.when(rollup_bit == 0, F.col(column)),
            "grouping_level": F.col("grouping_level") + rollup_bit,
        }
    ).drop("left_out")


def summary_cube(mart: Mart) -> DataFrame:
    """Compute distinct orders and customers, revenue and margin for all sixteen grouping sets.

    A plain cube with two distinct counts would shuffle 48 copies of each sale. Since an order has
    one customer, year and channel, and a customer has one segment, sales are aggregated by order
    and then by customer, and each dimension is rolled up as late as the distinct counts allow.
    """
    group_keys = ["grouping_level", *LEVEL_BITS]
    amount_sums = sum_columns("net_revenue", "gross_margin")
    sales = mart.completed().sales("category", "segment")
    sales = sales.withColumns(
        {"year": F.year("order_date"), "grouping_level": F.lit(0)}
    )
    sales = _add_rollup_rows(sales, "category")
    orders = sales.groupBy(*group_keys, "customer_id", "order_id").agg(*amount_sums)
    preaggregated = orders.groupBy(*group_keys, "customer_id").agg(
        F.count("*").alias("total_orders"), *amount_sums
    )
    # A customer has few rows per category. Shuffle them before the rollups multiply the row count.
    num_partitions = task_count(sales.sparkSession, mart.most_sales())
    repartitioned = preaggregated.repartition(num_partitions, "customer_id", "category")
    customers = (
        _add_rollup_rows(_add_rollup_rows(repartitioned, "year"), "channel_id")
        .groupBy(*group_keys, "customer_id")
        .agg(*sum_columns("total_orders"), *amount_sums)
    )
    segments = customers.groupBy(*group_keys).agg(
        *sum_columns("total_orders"),
        F.count("*").alias("total_customers"),
        *amount_sums
    )
    return (
        _add_rollup_rows(segments, "segment")
        .groupBy("grouping_level", "year", channel_name(), "category", "segment")
        .agg(*sum_columns("total_orders", "total_customers"), *amount_sums)
    )
