"""Interval join between the order item stream and the order stream.

Each stream must arrive in ascending ``load_date`` order, though one may run far ahead of the other.
A stream's watermark (its latest day) determines which rows of the other can no longer match. The
remaining rows, about two weeks' worth, are kept as state between batches. The streams are never
closed: pending items are stored separately and count as unmatched until their order arrives.

Spark's built-in stream-stream join keeps all rows of an order in one task, and never emits the last
week's pending items when the streams end. Joining within a batch can split a skewed order key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.operators.frames import union_all
from salesmart.operators.joins import lookup
from salesmart.session import run_concurrently
from salesmart.storage.store import Draft, Snapshot, Store, Table
from salesmart.streaming.sink import store_sink

MAX_WAIT_DAYS = 7

ITEM_MATCHES = Table(
    "item_matches",
    {
        "item_row_no": "bigint",
        "order_row_no": "bigint",
        "order_id": "bigint",
        "status": "string",
        "wait_days": "int",
    },
)
WAITING_ITEMS = Table("waiting_items", {"item_row_no": "bigint", "order_id": "bigint"})
OPEN_ROWS = Table(
    "open_rows",
    {
        "side": "string",
        "row_no": "bigint",
        "order_id": "bigint",
        "status": "string",
        "day": "int",
    },
)

_ITEMS, _ORDERS = "items", "orders"
_WATERMARKS_KEY = "days_reached"
_INITIAL_WATERMARK = -(2**30)


class OutOfOrderError(ValueError):
    """Rows arrived behind their stream's watermark, so their matches may have been evicted."""


def _match_items(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the item-order matches that involve a new row, and the unmatched items."""
    items = rows.filter(F.col("side") == _ITEMS).selectExpr(
        "row_no as item_row_no", "order_id", "day", "is_new"
    )
    orders = rows.filter(F.col("side") == _ORDERS).selectExpr(
        "row_no as order_row_no",
        "order_id",
        "status",
        "day as order_day",
        "is_new as order_is_new",
    )
    wait_days = F.col("order_day") - F.col("day")
    within_window = F.abs(wait_days) <= MAX_WAIT_DAYS
    matched_df = lookup(items, orders, "order_id", also=within_window).filter(
        "is_new or order_is_new"
    )
    order_days = orders.select("order_id", "order_day").distinct()
    unmatched_df = lookup(
        items, order_days, "order_id", also=within_window, how="left_anti"
    )
    return matched_df.withColumn("wait_days", wait_days), unmatched_df


def _finalize_matches(
    draft: Draft, batch_df: DataFrame, watermarks: dict[str, int]
) -> None:
    """Append the results that are final at these watermarks and save the remaining join state."""
    state_df = draft.read(OPEN_ROWS).withColumn("is_new", F.lit(False))
    combined_df = state_df.unionByName(batch_df.withColumn("is_new", F.lit(True)))
    item_cutoff_day = watermarks.get(_ORDERS, _INITIAL_WATERMARK) - MAX_WAIT_DAYS
    # Retain order rows both to match future items and to detect already matched items in state.
    order_cutoff_day = (
        min(watermarks.get(_ITEMS, _INITIAL_WATERMARK), item_cutoff_day) - MAX_WAIT_DAYS
    )
    cutoff_day = F.when(F.col("side") == _ITEMS, item_cutoff_day).otherwise(
        order_cutoff_day
    )
    matched_df, unmatched_df = _match_items(combined_df)
    is_expired = F.col("day") < item_cutoff_day
    run_concurrently(
        draft.spark,
        lambda: draft.append(
            ITEM_MATCHES, union_all([matched_df, unmatched_df.filter(is_expired)])
        ),
        lambda: draft.replace(WAITING_ITEMS, unmatched_df.filter(~is_expired)),
        lambda: draft.replace(
            OPEN_ROWS, combined_df.filter(F.col("day") >= cutoff_day)
        ),
    )


def _apply_batch(draft: Draft, rows: DataFrame) -> None:
    watermarks = draft.marks.setdefault(_WATERMARKS_KEY, {})
    for side, first_day, last_day in (
        rows.groupBy("side").agg(F.min("day"), F.max("day")).collect()
    ):
        if first_day < watermarks.setdefault(side, first_day):
            raise OutOfOrderError(
                f"{side} came {watermarks[side] - first_day} days out of order and could miss their "
                "partners; match all files in one batch, into a new folder"
            )
        watermarks[side] = max(watermarks[side], last_day)
    _finalize_matches(draft, rows, watermarks)


def match_streams(
    items: DataFrame, orders: DataFrame, store: Store
) -> DataStreamWriter:
    """Join each item to all its order's rows within a week of it and append to ``ITEM_MATCHES``.

    An unmatched item is emitted once, with nulls, after the order watermark passes its window. An
    out-of-order batch fails the stream without committing anything.
    """
    streams = {_ITEMS: items, _ORDERS: orders}
    combined_df = union_all(
        df.withColumn("side", F.lit(side)) for side, df in streams.items()
    )
    conformed_df = OPEN_ROWS.conform(
        combined_df.withColumn("day", F.unix_date("load_date"))
    )
    return store_sink(conformed_df, store, _apply_batch)


def get_current_matches(snapshot: Snapshot) -> DataFrame:
    """Return finalized results plus pending items as unmatched, as if the streams ended now."""
    return union_all(map(snapshot.read, (ITEM_MATCHES, WAITING_ITEMS)))
