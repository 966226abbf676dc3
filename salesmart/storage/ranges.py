"""Tables range-partitioned by ID, so that a small batch scans only a small part of the data.

Adjacent IDs share a partition, whose files are sorted by ID. Ranges are assigned to partitions
round-robin, so the partition count is bounded regardless of the ID distribution.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.storage.store import Snapshot, Table

RANGE_BITS = 16
_NUM_PARTITIONS = 4096
_RANGE_COLUMN = "id_range"
# If a batch touches at most this many ranges, also push min/max predicates down to Parquet.
_MAX_SPANS = 64
# Maximum ID counts for pushing an IN filter down to Parquet and for broadcasting, respectively.
MAX_LISTED_IDS = 10_000
MAX_BROADCAST_IDS = 5_000_000


def range_partitioned_table(
    name: str, columns: Mapping[str, str], unique: bool = False
) -> Table:
    """Define a table range-partitioned by its first column, which is also the key if ``unique``."""
    id_column = next(iter(columns))
    return Table(
        name,
        {**columns, _RANGE_COLUMN: "int"},
        partition_by=_RANGE_COLUMN,
        generated={
            _RANGE_COLUMN: f"pmod(shiftright(nvl({id_column}, 0), {RANGE_BITS}), {_NUM_PARTITIONS})"
        },
        key=id_column if unique else None,
        sort_by=id_column,
    )


def read_by_ids(snapshot: Snapshot, table: Table, df: DataFrame) -> DataFrame:
    """Read the stored rows whose ID occurs in ``df``, scanning only the matching partitions."""
    id_column = table.sort_by
    ids_df = df.select(id_column).dropna()
    bounds = (
        ids_df.groupBy(F.expr(table.generated[_RANGE_COLUMN]))
        .agg(F.min(id_column), F.max(id_column))
        .collect()
    )
    stored_df = snapshot.read(table, {partition for partition, _, _ in bounds})
    if 0 < len(bounds) <= _MAX_SPANS:
        predicates = (
            f"{id_column} >= {low} and {id_column} <= {high}" for _, low, high in bounds
        )
        stored_df = stored_df.filter(" or ".join(predicates))
    return stored_df.join(ids_df.distinct(), id_column, "left_semi")


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count`` is small. Assumes rows of an ID and one or two numbers."""
    return F.broadcast(df) if count <= MAX_BROADCAST_IDS else df


def prune_for_join(
    stored_df: DataFrame, other_df: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Pre-filter a large table for a join with up to ``max_rows`` rows on an integer ``key``.

    Small inputs use predicate pushdown, so only the pages of sorted files that can contain their
    IDs are read. Larger inputs use a broadcast semi join, which scans the table without shuffling
    it. If the input is too large for either to help, the table is returned unfiltered.
    """
    ids_df = other_df.select(key).dropna()
    if max_rows <= MAX_LISTED_IDS:
        in_list = ", ".join({f"{id_value}L" for (id_value,) in ids_df.collect()})
        return stored_df.filter(f"{key} in ({in_list})" if in_list else "false")
    if max_rows <= MAX_BROADCAST_IDS:
        return stored_df.join(F.broadcast(ids_df), key, "left_semi")
    return stored_df
