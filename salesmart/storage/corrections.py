"""Merge-on-read updates and deletes that avoid rewriting a large table.

Updated rows and tombstones are appended to the table's corrections, which every read applies. They
are compacted into the base table once they reach a significant fraction of their partition's rows,
so that over time the rows written stay proportional to the rows changed.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.storage.store import Draft, Store, Table

COMPACTION_RATIO = 0.25
# Below this many corrections, the read overhead is negligible.
FOLD_FROM_ROWS = 100_000


def _compact_corrections(
    draft: Draft, table: Table, partitions: Collection[int | None]
) -> None:
    if table.partition_by:
        draft.replace_partitions(table, draft.read(table, partitions), partitions)
    else:
        draft.replace(table, draft.read(table))


def _compact_if_needed(draft: Draft, table: Table) -> None:
    def count_by_partition(df: DataFrame) -> dict[int | None, int]:
        return dict(df.groupBy(table.partition_by or F.lit(None)).count().collect())

    pending_counts = count_by_partition(draft.read(table.corrections))
    if sum(pending_counts.values()) >= FOLD_FROM_ROWS:
        base_counts = count_by_partition(
            draft.read_uncorrected(
                table, pending_counts if table.partition_by else None
            )
        )
        if to_compact := [
            p
            for p, count in pending_counts.items()
            if count > COMPACTION_RATIO * base_counts.get(p, 0)
        ]:
            _compact_corrections(draft, table, to_compact)


def _append_corrections(draft: Draft, table: Table, df: DataFrame) -> None:
    sequence_key = f"{table.corrections.name}_made"
    draft.marks[sequence_key] = draft.marks.get(sequence_key, 0) + 1
    draft.append(
        table.corrections,
        df.withColumn("correction_no", F.lit(draft.marks[sequence_key])),
    )
    _compact_if_needed(draft, table)


def apply_corrections(draft: Draft, table: Table, changed_df: DataFrame) -> None:
    """Upsert rows already known to have changed, matching on ``table.identity``."""
    _append_corrections(
        draft, table, table.conform(changed_df).withColumn("withdrawn", F.lit(False))
    )


def apply_diff(draft: Draft, table: Table, before: DataFrame, after: DataFrame) -> None:
    """Replace the stored rows ``before`` with ``after``, writing only the differences."""
    old_df, new_df = (
        table.conform(df).select(*table.identity, F.struct("*").alias(name))
        for name, df in (("old", before), ("new", after))
    )
    diff_df = old_df.join(new_df, table.identity, "full").filter(
        "old is distinct from new"
    )
    changes_df = diff_df.selectExpr("nvl(new, old) as last", "new is null as withdrawn")
    _append_corrections(draft, table, changes_df.select("last.*", "withdrawn"))


def compact_all_corrections(store: Store) -> list[str]:
    """Compact all corrections so tools can read the files directly; return affected table names."""
    with store.update() as draft:
        corrected_tables = [
            table for table in draft.tables.values() if draft.paths(table.corrections)
        ]
        for table in corrected_tables:
            _compact_corrections(draft, table, draft.pieces(table.corrections))
    return [table.name for table in corrected_tables]
