"""Incrementally maintain monthly revenue from a stream of order rows.

Each time an order gets a newer row, a ledger entry records its contribution and month. The order's
previous entry is subtracted from the totals and the new one is added, no matter how late the order
is returned, cancelled or redated. The ledger is append-only, and each batch reads only the order id
ranges that it references.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.calendar import month_id, split_month_id
from salesmart.functions.money import TOTAL_AMOUNT, sum_columns
from salesmart.operators.frames import union_all
from salesmart.operators.joins import lookup
from salesmart.operators.winners import latest
from salesmart.plans.current import CurrentRecords, current_orders
from salesmart.plans.sales import get_valid_items, with_measures
from salesmart.session import run_concurrently
from salesmart.sources.landing import Sources
from salesmart.storage.ranges import range_partitioned_table, read_by_ids
from salesmart.storage.scratch import Scratch
from salesmart.storage.store import Draft, Snapshot, Store, Table
from salesmart.streaming.sink import store_sink

_AMOUNTS = {"net_revenue": TOTAL_AMOUNT, "gross_margin": TOTAL_AMOUNT}

ORDER_VALUES = range_partitioned_table(
    "order_values", {"order_id": "bigint", **_AMOUNTS}
)
CUSTOMER_VALIDITY = Table(
    "customer_standing", {"customer_id": "bigint", "segment_ok": "boolean"}
)

# Non-contributing orders get an entry with null amounts, so an older row cannot supersede them.
ORDER_LEDGER = range_partitioned_table(
    "order_ledger",
    {"order_id": "bigint", "row_no": "bigint", "month_id": "int", **_AMOUNTS},
)
MONTHLY_REVENUE = Table(
    "monthly_revenue", {"month_id": "int", "total_orders": "bigint", **_AMOUNTS}
)


def _store_lookups(draft: Draft, sources: Sources) -> None:
    current = CurrentRecords.of(sources)
    items = with_measures(get_valid_items(sources.order_items, current))
    run_concurrently(
        draft.spark,
        lambda: draft.replace(
            ORDER_VALUES, items.groupBy("order_id").agg(*sum_columns(*_AMOUNTS))
        ),
        lambda: draft.replace(CUSTOMER_VALIDITY, current.customers),
    )


def _entries(snapshot: Snapshot, orders: DataFrame) -> DataFrame:
    """Build ledger entries for new or updated orders, with any previous entry in ``former``."""
    ledger = read_by_ids(snapshot, ORDER_LEDGER, orders)
    previous_entries = latest(ledger, "order_id").select(
        "order_id", F.struct("*").alias("former")
    )
    changed_orders = (
        current_orders(orders)
        .join(previous_entries, "order_id", "left")
        .filter("former is null or row_no > former.row_no")
        .join(read_by_ids(snapshot, ORDER_VALUES, orders), "order_id", "left")
    )
    is_eligible = F.expr("completed and segment_ok and order_date is not null")
    return lookup(
        changed_orders, snapshot.read(CUSTOMER_VALIDITY), "customer_id", how="left"
    ).select(
        "order_id",
        "row_no",
        month_id("order_date").alias("month_id"),
        *(F.when(is_eligible, F.col(name)).alias(name) for name in _AMOUNTS),
        "former",
    )


def _signed_deltas(entries: DataFrame, sign: str) -> DataFrame:
    amounts = (f"{sign}{name} as {name}" for name in _AMOUNTS)
    revenue_entries = entries.filter("net_revenue is not null")
    return revenue_entries.selectExpr("month_id", f"{sign}1 as total_orders", *amounts)


def _apply_batch(draft: Draft, orders: DataFrame) -> None:
    with Scratch(draft.spark) as scratch:
        entries = scratch.keep(_entries(draft, orders))
        deltas = [
            _signed_deltas(entries, "+"),
            _signed_deltas(entries.select("former.*"), "-"),
        ]
        totals = (
            union_all([draft.read(MONTHLY_REVENUE), *deltas])
            .groupBy("month_id")
            .agg(*sum_columns("total_orders", *_AMOUNTS))
        )
        run_concurrently(
            draft.spark,
            lambda: draft.append(ORDER_LEDGER, entries),
            lambda: draft.replace(MONTHLY_REVENUE, totals.filter("total_orders > 0")),
        )


def track_monthly_revenue(
    orders: DataFrame, sources: Sources, store: Store
) -> DataStreamWriter:
    """Update ``MONTHLY_REVENUE`` after each batch of order rows.

    The items, products and customers in ``sources`` are assumed to be complete. They are reduced to
    lookup tables with one row per order and per customer when the store is first used.
    """
    if not store.has(ORDER_VALUES):
        with store.update() as draft:
            _store_lookups(draft, sources)
    return store_sink(orders, store, _apply_batch)


def monthly_revenue(snapshot: Snapshot) -> DataFrame:
    """Return the stored order count, revenue and margin for each month with completed sales."""
    return snapshot.read(MONTHLY_REVENUE).select(
        *split_month_id(), "total_orders", *_AMOUNTS
    )
