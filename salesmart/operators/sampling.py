"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.ordered import sum_before

# Hashes are uniform, so their top 14 bits split any stratum into 16,384 evenly sized blocks.
_BLOCK_SHIFT = 64 - 14


def stratified_sample(
    df: DataFrame, key: str, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / one_in) of each stratum's n rows; add ``stratum_size`` and ``weight``.

    Selects the rows with the lowest hashes of the unique ``key``, so physical order does not matter.
    Row counts per hash block identify the blocks containing the sample, and only those are sorted.
    """
    hashed = df.withColumn("_lot", F.xxhash64(F.lit(seed), key)).withColumns(
        {"_stratum": F.struct(*strata), "_block": F.shiftright("_lot", _BLOCK_SHIFT)}
    )
    stratum_window = Window.partitionBy("_stratum")
    selected_blocks = (
        hashed.groupBy("_stratum", "_block")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_before", sum_before("_rows", stratum_window.orderBy("_block")))
        .withColumn("stratum_size", F.sum("_rows").over(stratum_window))
        .withColumn("_quota", F.expr(f"(stratum_size + {one_in} - 1) div {one_in}"))
        .filter("_before < _quota")
    )
    block_window = Window.partitionBy("_stratum", "_block").orderBy("_lot", key)
    return (
        hashed.join(selected_blocks, ["_stratum", "_block"])
        .withColumn("_position", F.col("_before") + F.row_number().over(block_window))
        .filter("_position <= _quota")
        .selectExpr(*df.columns, "stratum_size", "stratum_size / _quota as weight")
    )
