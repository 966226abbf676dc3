"""Maintain the latest row for each order from a stream of order rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.money import sum_columns
from salesmart.operators.frames import union_all
from salesmart.sources.layouts import ORDERS
from salesmart.storage.corrections import apply_diff
from salesmart.storage.ranges import range_partitioned_table, read_by_ids
from salesmart.storage.scratch import Scratch
from salesmart.storage.store import Draft, Store
from salesmart.streaming.sink import store_sink

_FIELDS = ("customer_id", "order_date", "status", "channel", "order_total")

CURRENT_ORDERS = range_partitioned_table(
    "current_orders",
    {
        "order_id": "bigint",
        "row_no": "bigint",
        **{name: ORDERS.columns[name] for name in _FIELDS},
        "rows_seen": "bigint",
    },
    unique=True,
)


def _apply_batch(draft: Draft, orders: DataFrame) -> None:
    """Insert new orders and update existing ones, leaving all other stored rows untouched."""
    with Scratch(draft.spark) as scratch:
        existing_df = scratch.keep(read_by_ids(draft, CURRENT_ORDERS, orders))
        dfs = [
            existing_df.selectExpr("*", "true as known"),
            orders.selectExpr("*", "1L as rows_seen"),
        ]
        latest_values = (
            F.max_by(name, "row_no").alias(name) for name in ("row_no", *_FIELDS)
        )
        merged_df = scratch.keep(
            union_all(dfs)
            .groupBy("order_id")
            .agg(
                *latest_values,
                *sum_columns("rows_seen"),
                F.expr("count(known) > 0 as known")
            )
        )
        draft.append(CURRENT_ORDERS, merged_df.filter("not known"))
        apply_diff(draft, CURRENT_ORDERS, existing_df, merged_df.filter("known"))


def upsert_order_stream(orders: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert into ``CURRENT_ORDERS``, keeping the highest ``row_no`` regardless of arrival order."""
    return store_sink(orders, store, _apply_batch)
