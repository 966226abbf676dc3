"""Merge order status events from the returns desk into the sales fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import sum_columns
from salesmart.operators.joins import lookup
from salesmart.operators.winners import latest
from salesmart.session import run_concurrently
from salesmart.sources.landing import filter_valid_changes
from salesmart.storage.corrections import apply_corrections
from salesmart.storage.merge import get_affected_partitions
from salesmart.storage.ranges import prune_for_join
from salesmart.storage.scratch import materialize
from salesmart.storage.store import Draft, Store
from salesmart.warehouse.schema import (
    FACT_SALES,
    LATEST_STATUS_CHANGES,
    UNMATCHED_CHANGES,
)


def _stored_orders(draft: Draft) -> DataFrame:
    """Return the fact table's orders with their totals, ``old_status`` and ``new_status``.

    After a reload, an order may appear in two month partitions, each with its own status.
    """
    orders = (
        draft.read(FACT_SALES)
        .groupBy("order_id", "month_id", F.col("status").alias("old_status"))
        .agg(F.count("*").alias("sale_rows"), *sum_columns("net_revenue"))
    )
    joined = orders.join(draft.read(LATEST_STATUS_CHANGES), "order_id", "left")
    return joined.select(
        *orders.columns, F.coalesce("status", "old_status").alias("new_status")
    )


def _update_fact(draft: Draft, orders: DataFrame) -> None:
    changed = orders.filter("old_status != new_status").select(
        "order_id", "month_id", "new_status"
    )
    if months := get_affected_partitions(FACT_SALES, changed):
        fact = prune_for_join(
            draft.read(FACT_SALES, months), changed, "order_id", changed.count()
        )
        sales = lookup(fact, changed, "order_id", "month_id", sampled=fact)
        apply_corrections(
            draft, FACT_SALES, sales.withColumn("status", F.col("new_status"))
        )


def _store_unmatched_changes(
    draft: Draft, events: DataFrame, orders: DataFrame
) -> None:
    pending = events.unionByName(draft.read(UNMATCHED_CHANGES))
    order_ids = orders.select("order_id")
    unmatched = lookup(pending, order_ids, "order_id", how="left_anti", sampled=pending)
    draft.replace(UNMATCHED_CHANGES, unmatched.distinct())


def merge_status_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Set each sale's status from its order's latest event, leaving other columns unchanged.

    Only sales whose status changes are written. Events for orders without stored sales go to
    ``UNMATCHED_CHANGES``. Later deliveries and reloads apply all events; a full refresh discards
    them. Returns order counts, sale counts and revenue grouped by old and new status.
    """
    events = filter_valid_changes(changes)
    with store.update() as draft:
        combined = events.unionByName(draft.read(LATEST_STATUS_CHANGES))
        draft.replace(
            LATEST_STATUS_CHANGES,
            latest(combined, "order_id", by="(changed_at, change_id)"),
        )
        orders = materialize(_stored_orders(draft))
        run_concurrently(
            store.spark,
            lambda: _update_fact(draft, orders),
            lambda: _store_unmatched_changes(draft, events, orders),
        )
    return orders.groupBy("old_status", "new_status").agg(
        F.count_distinct("order_id").alias("total_orders"),
        *sum_columns("sale_rows", "net_revenue"),
    )
