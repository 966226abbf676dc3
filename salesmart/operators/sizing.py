"""Partition sizing based on row counts.

By default, Spark caps tasks at the session's shuffle partition count and coalesces partitions by
compressed size, a poor estimate of the memory needed for sorting, row fan-out and aggregation.
"""

from math import ceil

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000
# Below this row count, a task is not worth its overhead, even if a core is idle.
_MIN_ROWS_PER_TASK = 50_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that gives each task at most ``ROWS_PER_TASK`` rows."""
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK
    )
    return max(ceil(rows / ROWS_PER_TASK), min_parallelism, 1)
