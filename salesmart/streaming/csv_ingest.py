"""Ingest CSV records into typed tables as they land."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.money import sum_columns
from salesmart.operators.frames import union_all
from salesmart.session import run_concurrently
from salesmart.sources.csv_records import (
    REJECTED_RECORDS,
    accepted_table,
    ingest_records,
)
from salesmart.sources.layouts import LAYOUTS
from salesmart.storage.store import Draft, Snapshot, Store, Table
from salesmart.streaming.sink import store_sink

RECORDS_SEEN = Table("records_seen", {"source_name": "string", "records": "bigint"})


def _apply_batch(draft: Draft, records: DataFrame) -> None:
    counts_df = draft.read(RECORDS_SEEN).unionByName(
        records.selectExpr("source_name", "1 as records")
    )
    run_concurrently(
        draft.spark,
        lambda: ingest_records(draft, records),
        lambda: draft.replace(
            RECORDS_SEEN, counts_df.groupBy("source_name").agg(*sum_columns("records"))
        ),
    )


def ingest_stream(records: DataFrame, store: Store) -> DataStreamWriter:
    """Append valid records to one typed table per source and quarantine invalid ones."""
    return store_sink(records, store, _apply_batch)


def ingest_counts(snapshot: Snapshot) -> DataFrame:
    """Count accepted and rejected records per source, reporting the remainder as skipped."""
    accepted_dfs = (
        snapshot.read(accepted_table(layout)).select(
            F.lit(layout.name).alias("source_name"), F.lit(1).alias("accepted")
        )
        for layout in LAYOUTS
    )
    rejected_df = snapshot.read(REJECTED_RECORDS).selectExpr(
        "source_name", "1 as rejected"
    )
    return (
        union_all([snapshot.read(RECORDS_SEEN), rejected_df, *accepted_dfs])
        .groupBy("source_name")
        .agg(*sum_columns("records", "accepted", "rejected"))
        .fillna(0)
        .withColumn("skipped", F.expr("records - accepted - rejected"))
        .drop("records")
    )
