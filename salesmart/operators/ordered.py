"""Order-dependent computations over groups of any size.

A window processes each group in a single task. These operators range-partition the data evenly,
apply windows within each partition, and propagate one summary row per partition across boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.operators.winners import top_per_group
from salesmart.storage.scratch import materialize


def sum_before(measure: str, window: WindowSpec) -> Column:
    """Sum a column over the preceding rows of an ordered window; 0 for the first row."""
    return F.sum(measure).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(measure)


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add ``_range``, a partition id non-decreasing in sort order.

    Range boundaries are sampled, so the result is materialized: all downstream stages and their
    retries must see the same boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def running_totals(
    df: DataFrame,
    measures: Sequence[str],
    order_by: Sequence[Column | str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``<measure>_before`` (sum of preceding rows) and ``<measure>_overall`` (total) per group.

    ``order_by`` must be unique within a group, and measures must not be null.
    """
    partitioned = _partition_by_range(df, [*group, *order_by]).withColumn(
        "_part", F.struct("_range", *group)
    )
    group_window = Window.partitionBy(*(f"_part.{name}" for name in group))
    partition_window = Window.partitionBy("_part").orderBy(*order_by)
    offset_cols, running_total_cols = {}, {}
    for name in measures:
        before_col = f"{name}_before"
        offset_cols[before_col] = sum_before(name, group_window.orderBy("_part._range"))
        offset_cols[f"{name}_overall"] = F.sum(name).over(group_window)
        running_total_cols[before_col] = F.col(before_col) + sum_before(
            name, partition_window
        )
    partition_totals = partitioned.groupBy("_part").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = partition_totals.withColumns(offset_cols).drop(*measures)
    return (
        partitioned.join(offsets, "_part")
        .withColumns(running_total_cols)
        .drop("_range", "_part")
    )


def _last_rows_before(
    partitioned: DataFrame, order_by: Sequence[str], count: int
) -> DataFrame:
    """Return ``_carried`` for each range: an array of the ``count`` preceding rows, nearest first."""
    tails = top_per_group(
        partitioned, ["_range"], list(map(F.desc, order_by)), count, rank="_from_end"
    )
    window = Window.orderBy(*order_by)
    trailing_rows = F.array(
        *(F.lag(F.struct("*"), offset).over(window) for offset in range(count))
    )
    boundary_rows = tails.withColumn("_ending", trailing_rows).filter("_from_end = 1")
    return boundary_rows.select(
        "_range", F.lag("_ending").over(window).alias("_carried")
    )


def with_previous(
    df: DataFrame, column: str, order_by: Sequence[str], group: str, count: int = 1
) -> DataFrame:
    """Add ``previous``: an array of up to ``count`` lagged values of the column, nearest first.

    ``order_by`` must be unique within a group, and the column must not be null.
    """
    partitioned = _partition_by_range(df, [group, *order_by])
    window = Window.partitionBy("_range", group).orderBy(*order_by)
    local_lags = (F.lag(column, offset + 1).over(window) for offset in range(count))
    boundary_lags = (
        F.expr(
            f"if(_carried[{offset}].{group} <=> {group}, _carried[{offset}].{column}, null)"
        )
        for offset in range(count)
    )
    previous = F.slice(F.array_compact(F.array(*local_lags, *boundary_lags)), 1, count)
    # The broadcast is small: one row per range, so at most one per shuffle partition.
    boundary_rows = F.broadcast(
        _last_rows_before(partitioned, [group, *order_by], count)
    )
    return partitioned.join(boundary_rows, "_range").select(
        *df.columns, previous.alias("previous")
    )
