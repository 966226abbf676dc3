"""Exact percentiles and rank scores.

Rows are counted per distinct value first, and the counts are then accumulated across range
partitions, so neither a large group nor a skewed value is ever concentrated in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import explode_rows
from salesmart.operators.ordered import running_totals


def compute_distribution(
    df: DataFrame, value_col: str, group: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute ``rows``, ``rows_before``, ``rows_overall`` and ``aggs`` per group and value."""
    counts = df.groupBy(*group, value_col).agg(F.count("*").alias("rows"), *aggs)
    return running_totals(counts, ["rows"], [value_col], group)


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate over :func:`compute_distribution` rows."""
    reaches_rank = F.expr(f"(rows_before + rows) * 100 >= rows_overall * {percent}")
    return F.min(F.when(reaches_rank, F.col(value_col)))


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score per numeric measure: 1 + floor(levels * fraction of rows with a lower value).

    Equal values get equal scores. Only each score's lower bound is collected to the driver, at most
    ``levels`` per measure, and the rows are then scored without a join. The input is read twice.
    """
    unpivoted = df.select(
        explode_rows({"name": name, "value": expr} for name, expr in measures.items())
    )
    thresholds = (
        compute_distribution(unpivoted, "value", ["name"])
        .groupBy(
            "name",
            F.expr(f"int(1 + {levels} * rows_before div rows_overall)").alias("score"),
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    scores = {name: F.lit(1) for name in measures}
    for name, score, lower_bound in sorted(thresholds):
        scores[name] = F.when(measures[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return df.withColumns(scores)
