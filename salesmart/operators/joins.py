"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from salesmart.operators.sizing import task_count
from salesmart.session import shuffle_partitions, is_skew_join_enabled

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def _sample_keys(df: DataFrame, keys: Sequence[str]) -> tuple[int, dict[int, int]]:
    """Sample ``df`` and return the sample size and the most frequent keys' counts by key hash."""
    sample = df.select(_hash_keys(keys).alias("marker")).sample(_SAMPLE_FRACTION, 0)
    counts = sample.rollup("marker").count()
    key_counts = dict(counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS + 1))
    return key_counts.pop(None, 0), key_counts


def _find_hot_keys(
    key_counts: dict[int, int], rows_per_partition: float
) -> dict[int, int]:
    """Map the hash of each key that would fill several shuffle partitions to its partition count."""
    return {
        key_hash: int(count / rows_per_partition)
        for key_hash, count in key_counts.items()
        if count >= max(2 * rows_per_partition, _MIN_SAMPLED_ROWS)
    }


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key's rows in ``_lane``, and replicate its lookup rows for every salt value."""
    salt_counts = F.expr(
        f"map({', '.join(f'{key_hash}L, {count}' for key_hash, count in hot_keys.items())})"
    )
    num_salts = F.when(
        _hash_keys(keys).isin(*hot_keys), salt_counts[_hash_keys(keys)]
    ).otherwise(1)
    salt_source_col = next((name for name in df.columns if name not in keys), keys[0])
    return (
        df.withColumn("_lane", F.pmod(F.hash(salt_source_col), num_salts)),
        lookup_df.withColumn("_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    also: Column | None = None,
    how: str = "inner",
    sampled: DataFrame | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on same-named keys, spreading hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come straight
    from a shuffle and nothing downstream relies on their partitioning. An aggregate on the same key
    before or after the join, which is the usual case here, silently disables that. The keys are
    therefore compared in an equivalent form whose partitioning no adjacent operator shares.

    AQE still misses a key whose rows compress well or come from one file. Where that is likely,
    pass as ``sampled`` a DataFrame that is cheap to scan and has the same key frequencies as
    ``df``. Its hot keys are then salted by the first non-key column of ``df``, and the join may
    reuse adjacent shuffles. If the session has no skew join support, ``df`` itself is sampled.

    A ``bounded`` join is always sampled, and its task count scales with its row count. That bounds
    the memory per task, including for aggregates that follow it without a shuffle.

    ``how`` is inner or any kind of left join, and ``also`` is an extra join condition. No hint is
    applied: Spark broadcasts a side only if it is below the broadcast threshold.
    """
    spark = df.sparkSession
    if sampled is None and (bounded or not is_skew_join_enabled(spark)):
        sampled = df
    if sampled is not None:
        sample_size, key_counts = _sample_keys(sampled, keys)
        num_tasks = (
            task_count(spark, round(sample_size / _SAMPLE_FRACTION)) if bounded else 1
        )
        if hot_keys := _find_hot_keys(
            key_counts, sample_size / max(num_tasks, shuffle_partitions(spark))
        ):
            (df, lookup_df), keys = _salt_hot_keys(df, lookup_df, keys, hot_keys), (
                *keys,
                "_lane",
            )
        if num_tasks > 1:
            df = df.repartition(num_tasks, *keys)
            lookup_df = lookup_df.repartition(num_tasks, *keys)
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [f"{key} = {right_key}" for key, right_key in right_keys.items()]
    first_key = keys[0]
    if sampled is None and isinstance(
        lookup_df.schema[first_key].dataType, IntegralType
    ):
        conditions[0] = f"~{first_key} = ~{right_keys[first_key]}"
    elif sampled is None:
        conditions.append(f"hash({first_key}) = hash({right_keys[first_key]})")
    join_condition = F.expr(" and ".join(conditions))
    if also is not None:
        join_condition &= also
    return df.join(lookup_df.withColumnsRenamed(right_keys), join_condition, how).drop(
        "_lane", *right_keys.values()
    )
