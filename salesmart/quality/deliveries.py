"""Checks on source data deliveries: arrival lag and revenue by load outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.domain import COMPLETED
from salesmart.functions.calendar import year_and_month
from salesmart.functions.money import LINE_NET, total
from salesmart.plans.current import CurrentRecords
from salesmart.plans.sales import validate_items
from salesmart.sources.landing import Sources

LAG_DAYS = (1, 7, 30)


def order_lags(orders: DataFrame) -> DataFrame:
    """Summarize the lag to first arrival and the latest load date for each order month."""
    deliveries = orders.groupBy("order_id").agg(
        F.max_by("order_date", "row_no").alias("order_date"),
        F.min("load_date").alias("first_delivery"),
        F.max("load_date").alias("last_delivery"),
    )
    lag = F.datediff("first_delivery", "order_date")
    return (
        deliveries.filter("order_date is not null")
        .groupBy(*year_and_month("order_date"))
        .agg(
            F.count("*").alias("total_orders"),
            *(F.count_if(lag <= days).alias(f"within_{days}d") for days in LAG_DAYS),
            F.expr("count_if(last_delivery > first_delivery)").alias("came_again"),
            F.max("last_delivery").alias("last_delivery"),
        )
    )


def revenue_by_outcome(sources: Sources) -> DataFrame:
    """Aggregate the row count and net revenue of all items by load month and outcome.

    The ``outcome`` is the rejection reason, or ``completed`` or ``not_completed`` for a sale.
    Only completed rows are included in the revenue reports.
    """
    sale_outcome = F.when(F.col("status") == COMPLETED, COMPLETED).otherwise(
        "not_completed"
    )
    return (
        validate_items(sources.order_items, CurrentRecords.of(sources))
        .groupBy(
            *year_and_month("load_date"),
            F.coalesce("reason", sale_outcome).alias("outcome"),
        )
        .agg(F.count("*").alias("item_rows"), total(LINE_NET).alias("net_revenue"))
    )
