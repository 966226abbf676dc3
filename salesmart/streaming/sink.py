"""Commit each micro-batch to a store exactly once."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from salesmart.storage import files
from salesmart.storage.store import Draft, Store
from salesmart.storage.upkeep import compact

log = logging.getLogger(__name__)

LAST_BATCH = "last_batch"
BATCHES_PER_COMPACTION = 10


def store_sink(
    stream: DataFrame, store: Store, apply_batch: Callable[[Draft, DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``apply_batch`` to update the store's tables for each batch.

    Spark checkpoints to the store's directory and replays any unfinished batch on restart. The
    batch id is committed together with the batch's changes, so replays are detected. All state is
    kept in the store's tables; ``stream`` must be stateless.
    """
    checkpoint_path = f"{store.root}/progress"
    if LAST_BATCH in store.snapshot().marks and not files.exists(
        store.spark, checkpoint_path
    ):
        raise FileNotFoundError(
            f"{checkpoint_path} is gone, so the stream cannot tell where to resume"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().marks.get(LAST_BATCH, -1):
            log.info("batch %d of %s is already published", batch_id, store.root)
            return
        with store.update() as draft:
            apply_batch(draft, batch_df)
            draft.marks[LAST_BATCH] = batch_id
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact(store)

    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has landed since the last run, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
