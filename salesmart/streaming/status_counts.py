"""Count status feed messages per day.

Duplicates can arrive arbitrarily late, so no watermark could safely evict a message from Spark's
state. Processed ids are stored in a table instead, partitioned by the month of the change.
Duplicates are identical, so each batch only needs to read the partitions that it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.calendar import month_id
from salesmart.functions.money import sum_columns
from salesmart.session import run_concurrently
from salesmart.sources.landing import filter_valid_changes
from salesmart.storage.merge import get_affected_partitions
from salesmart.storage.store import Draft, Store, Table
from salesmart.streaming.sink import store_sink

LATE_AFTER_SECONDS = 24 * 60 * 60

COUNTED_CHANGES = Table(
    "counted_changes",
    {"change_id": "bigint", "month_id": "int"},
    partition_by="month_id",
)
STATUS_COUNTS = Table(
    "status_counts",
    {
        "change_date": "date",
        "status": "string",
        "on_time": "bigint",
        "late": "bigint",
        "max_delay_seconds": "bigint",
    },
)


def _to_count_rows(changes: DataFrame) -> DataFrame:
    delay_seconds = (F.col("published_at") - F.col("changed_at")).cast("decimal(20,6)")
    is_late = delay_seconds > LATE_AFTER_SECONDS
    return filter_valid_changes(changes).select(
        "change_id",
        month_id("changed_at").alias("month_id"),
        F.col("changed_at").cast("date").alias("change_date"),
        "status",
        (~is_late).cast("bigint").alias("on_time"),
        is_late.cast("bigint").alias("late"),
        F.floor(delay_seconds).cast("bigint").alias("max_delay_seconds"),
    )


def _apply_batch(draft: Draft, messages: DataFrame) -> None:
    processed_ids = draft.read(
        COUNTED_CHANGES, get_affected_partitions(COUNTED_CHANGES, messages)
    )
    new_messages = messages.distinct().join(processed_ids, "change_id", "left_anti")
    counts = (
        draft.read(STATUS_COUNTS)
        .unionByName(STATUS_COUNTS.conform(new_messages))
        .groupBy("change_date", "status")
        .agg(
            *sum_columns("on_time", "late"),
            F.max("max_delay_seconds").alias("max_delay_seconds")
        )
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(COUNTED_CHANGES, new_messages),
        lambda: draft.replace(STATUS_COUNTS, counts),
    )


def count_status_stream(changes: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``STATUS_COUNTS``: deduplicated on-time and late counts per day and status."""
    return store_sink(_to_count_rows(changes), store, _apply_batch)
