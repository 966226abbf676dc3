"""An accumulating snapshot fact table with one row per order, tracking its status changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.domain import CANCELLED, RETURNED
from salesmart.functions.money import TOTAL_AMOUNT
from salesmart.operators.ordered import with_previous
from salesmart.plans.mart import Mart
from salesmart.sources.landing import filter_valid_changes
from salesmart.storage.store import Table

FACT_ORDERS = Table(
    "fact_orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "sale_rows": "bigint",
        "net_revenue": TOTAL_AMOUNT,
        "current_status": "string",
        "status_moves": "bigint",
        "returned_on": "date",
        "cancelled_on": "date",
        "days_to_return": "int",
    },
)


def _first_status_date(status: str) -> Column:
    return F.min(F.when(F.col("status") == status, F.col("changed_at"))).cast("date")


def _aggregate_status_history(changes: DataFrame) -> DataFrame:
    """Aggregate status events per order, spreading a skewed order's events across tasks."""
    sort_keys = ["changed_at", "change_id"]
    events = (
        filter_valid_changes(changes)
        .select("order_id", "status", *sort_keys)
        .distinct()
    )
    return (
        with_previous(events, "status", sort_keys, group="order_id")
        .groupBy("order_id")
        .agg(
            F.min_by("status", F.struct(*sort_keys)).alias("first_status"),
            F.max_by("status", F.struct(*sort_keys)).alias("last_status"),
            F.count_if(F.col("status") != F.get("previous", 0)).alias("later_moves"),
            _first_status_date(RETURNED).alias("returned_on"),
            _first_status_date(CANCELLED).alias("cancelled_on"),
        )
    )


def order_lifecycles(mart: Mart, changes: DataFrame) -> DataFrame:
    """Return one row per order with sales, applying its status events in event-time order.

    ``status_moves`` counts the events that changed the status. An event may predate its order,
    so ``days_to_return`` can be negative.
    """
    orders_with_history = mart.orders().join(
        _aggregate_status_history(changes), "order_id", "left"
    )
    derived_columns = {
        "current_status": F.coalesce("last_status", "status"),
        "status_moves": F.expr("nvl(later_moves + int(first_status != status), 0)"),
        "days_to_return": F.datediff("returned_on", "order_date"),
    }
    return FACT_ORDERS.conform(orders_with_history.withColumns(derived_columns))
