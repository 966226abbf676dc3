"""Gaps-and-islands search for the first unoccupied positions in each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.winners import top_per_group


def find_first_free_positions(
    occupied: DataFrame, group_cols: Sequence[str], position_col: str, limit: int
) -> DataFrame:
    """Return the ``limit`` lowest positions missing from each group, starting at 1.

    Free and occupied runs alternate, and a run starts wherever exactly one of a position and its
    predecessor is occupied. Only the first 2 * ``limit`` run starts are needed, so a group's
    positions are never collected or enumerated in full.
    """
    boundaries = occupied.select(
        *group_cols,
        F.explode(F.array(position_col, F.col(position_col) + 1)).alias("_start")
    )
    origins = occupied.select(*group_cols).distinct().withColumn("_start", F.lit(1))
    run_starts = (
        boundaries.unionByName(origins)
        .groupBy(*group_cols, "_start")
        .count()
        .filter("count % 2 = 1")
    )
    window = Window.partitionBy(*group_cols).orderBy("_start")
    run_end = F.least(F.lead("_start").over(window), F.col("_start") + limit) - 1
    free_runs = (
        top_per_group(run_starts, group_cols, ["_start"], 2 * limit, rank="_run")
        .withColumn("_positions", F.sequence("_start", run_end))
        .filter("_run % 2 = 1")
    )
    lowest_positions = F.slice(
        F.sort_array(F.flatten(F.collect_list("_positions"))), 1, limit
    )
    free_positions = free_runs.groupBy(*group_cols).agg(
        lowest_positions.alias("_positions")
    )
    return free_positions.select(
        *group_cols, F.explode("_positions").alias(position_col)
    )
