"""Merge rows into a stored table by key."""

from pyspark.sql import DataFrame

from salesmart.storage.corrections import apply_diff
from salesmart.storage.store import Draft, Table


def get_affected_partitions(table: Table, *dfs: DataFrame) -> set[int]:
    """Collect the distinct partition values. Tables are partitioned by month, so there are few."""
    partitions_df = dfs[0].select(table.partition_by)
    for df in dfs[1:]:
        partitions_df = partitions_df.union(df.select(table.partition_by))
    return {row[0] for row in partitions_df.distinct().collect()}


def upsert(draft: Draft, table: Table, key: str, rows: DataFrame) -> None:
    """Insert ``rows`` (one per key), replacing any existing rows with the same key."""
    unchanged_df = draft.read(table).join(rows, key, "left_anti")
    draft.replace(table, unchanged_df.unionByName(table.conform(rows)))


def insert_missing(draft: Draft, table: Table, key: str, rows: DataFrame) -> None:
    """Insert the ``rows`` (one per key) whose key is new, without rewriting existing files."""
    missing_df = rows.join(draft.read(table), key, "left_anti")
    if draft.paths(table.corrections):
        # One of these keys may have a tombstone, which would mask an appended row.
        apply_diff(draft, table, table.empty(draft.spark), missing_df)
    else:
        draft.append(table, missing_df)
