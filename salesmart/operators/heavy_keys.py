"""Heavy-hitter detection, with memory use independent of the column's cardinality."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_heavy_keys(df: DataFrame, key_col: str, min_share: Fraction) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of the rows with a non-null key.

    A frequent-items sketch of about ``1 / min_share`` counters finds candidates with no false
    negatives, regardless of row order. A second pass counts only those, so ``key_rows`` and
    ``total_rows`` are exact.
    """
    keys = df.select(key_col).dropna()
    candidates = keys.stat.freqItems([key_col], float(min_share)).first()[0]
    counts = (
        keys.groupBy(
            F.when(F.col(key_col).isin(candidates), F.col(key_col)).alias(key_col)
        )
        .agg(F.count("*").alias("key_rows"))
        .withColumn("total_rows", F.sum("key_rows").over(Window.partitionBy()))
    )
    meets_threshold = (
        F.col("key_rows") * min_share.denominator
        >= F.col("total_rows") * min_share.numerator
    )
    return counts.filter(F.col(key_col).isNotNull() & meets_threshold)
