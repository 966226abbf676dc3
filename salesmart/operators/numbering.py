"""Gapless surrogate keys, ordered by a unique 64-bit position."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.ordered import sum_before
from salesmart.storage.scratch import Scratch

# A block holds at most 2**18 rows and a region 2**22 blocks, which leaves at most 2**24 regions.
_BLOCK_BITS = 18
_REGION_BITS = 22


def _with_blocks(df: DataFrame, position_col: str) -> DataFrame:
    # Joins infer no null filter on a non-nullable block, so the counts are computed only once.
    return df.withColumn(
        "_block", F.coalesce(F.shiftright(position_col, _BLOCK_BITS), F.lit(0))
    )


def _compute_block_offsets(blocked: DataFrame) -> DataFrame:
    """Count the rows before each block: its region's offset plus its offset within the region."""
    blocks = (
        blocked.groupBy("_block")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_region", F.shiftright("_block", _REGION_BITS))
    )
    regions = (
        blocks.groupBy("_region")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            "_region", sum_before("_rows", Window.orderBy("_region")).alias("_start")
        )
    )
    offset_in_region = sum_before(
        "_rows", Window.partitionBy("_region").orderBy("_block")
    )
    return (
        blocks.withColumn("_in_region", offset_in_region)
        .join(regions, "_region", "left")
        .selectExpr("_block", "_start + _in_region as _start")
    )


def with_runs(
    df: DataFrame, position_col: str, run_length: int, scratch: Scratch
) -> DataFrame:
    """Add a zero-based ``run`` that increases about every ``run_length`` rows in position order.

    A run consists of whole blocks, so it exceeds that length by less than one block.
    """
    blocked = _with_blocks(df, position_col)
    runs = _compute_block_offsets(blocked).selectExpr(
        "_block", f"int(_start div {run_length}) as run"
    )
    return blocked.join(scratch.keep(runs), "_block").drop("_block")


def number_rows(
    df: DataFrame, position_col: str, key_col: str, after: int = 0
) -> DataFrame:
    """Add ``key_col``, numbered from ``after + 1`` by ascending ``position_col``.

    Positions are unique, so their leading bits split the rows into blocks of bounded size whatever
    their distribution. Nothing is sampled, and a retried task produces the same numbers. ``df`` is
    read twice, the first time only for its positions, and shuffled once.
    """
    blocked = _with_blocks(df, position_col)
    block_row_number = F.row_number().over(
        Window.partitionBy("_block").orderBy(position_col)
    )
    return (
        blocked.withColumn("_in_block", block_row_number)
        .join(_compute_block_offsets(blocked), "_block", "left")
        .select(
            (F.col("_start") + F.col("_in_block") + after).alias(key_col), *df.columns
        )
    )


def fill_keys(df: DataFrame, position_col: str, key_col: str, after: int) -> DataFrame:
    """Like :func:`number_rows`, but preserve existing non-null values of ``key_col``."""
    if key_col not in df.columns:
        return number_rows(df, position_col, key_col, after)
    numbered = number_rows(
        df.filter(F.isnull(key_col)).drop(key_col), position_col, key_col, after
    )
    return numbered.unionByName(df.filter(F.isnotnull(key_col)))
