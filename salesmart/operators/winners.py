"""Deduplication by key and top-N selection per group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], agg_fn: Callable[[str], str]
) -> DataFrame:
    aggs = (
        F.expr(f"{agg_fn(name)} as {name}") for name in rows.columns if name not in keys
    )
    return rows.groupBy(*keys).agg(*aggs)


def latest(rows: DataFrame, *keys: str, by: str = "row_no") -> DataFrame:
    """Return the row with the highest ``by`` per key, nulls included. Ties are broken arbitrarily.

    Partial aggregation reduces the duplicates of a hot key before the shuffle. Each column is
    aggregated separately, which lets Spark prune unused columns and use hash aggregation instead
    of sort aggregation when no string columns remain.
    """
    return _deduplicate_by_key(rows, keys, lambda name: f"max_by({name}, {by})")


def latest_whole(rows: DataFrame, *keys: str, by: str = "row_no") -> DataFrame:
    """Like :func:`latest`, for when most columns are used: shuffles ``by`` once, not per column."""
    return top_per_group(rows, keys, [F.desc(by)], 1, rank="_rank").drop("_rank")


def earliest(rows: DataFrame, *keys: str, by: str = "row_no") -> DataFrame:
    """Return the row with the lowest ``by`` per key; see :func:`latest`."""
    return _deduplicate_by_key(rows, keys, lambda name: f"min_by({name}, {by})")


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the column ``rank``.

    Spark pushes the limit down to each task before the shuffle, so a full group is never shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= limit)
