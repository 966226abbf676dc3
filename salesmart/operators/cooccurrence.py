"""Exact item co-occurrence counts, without enumerating every pair in a wide basket.

``members`` has one row per ``basket`` and distinct ``item``, with the basket's ``size``.

A narrow basket pairs each item with fewer than ``MAX_NARROW_BASKET_SIZE`` others, which is linear
work. Wide baskets use the prefix filter of set-overlap joins (Chaudhuri, Ganti and Kaushik, 2006):
two items that share t baskets also share one that is not among the t - 1 widest of either. Each
item's widest baskets are therefore deferred, and only probed for the candidates found elsewhere.
The rest of a wide basket is split into tiles of bounded size, so nothing is capped or dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import union_all
from salesmart.operators.joins import lookup
from salesmart.operators.winners import top_per_group
from salesmart.storage.scratch import Scratch, materialize

MAX_NARROW_BASKET_SIZE = 64

_PAIR_KEYS = ["item_a", "item_b"]
_MEMBER_KEYS = ["basket", "item"]


def with_basket_sizes(members: DataFrame) -> DataFrame:
    """Add each basket's ``size`` to rows of ``basket`` and ``item``."""
    return lookup(
        members, members.groupBy("basket").agg(F.count("*").alias("size")), "basket"
    )


def _filter_narrow_baskets(members: DataFrame) -> DataFrame:
    return members.filter(F.col("size").between(2, MAX_NARROW_BASKET_SIZE))


def _filter_wide_baskets(members: DataFrame) -> DataFrame:
    return members.filter(F.col("size") > MAX_NARROW_BASKET_SIZE)


def _select_deferred_members(members: DataFrame, num_baskets: int) -> DataFrame:
    """Select each item's rows in its ``num_baskets`` largest wide baskets."""
    return top_per_group(
        _filter_wide_baskets(members),
        ["item"],
        [F.desc("size"), "basket"],
        num_baskets,
        "rank",
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Split each basket into tiles so that every item pair is generated by exactly one tile.

    A tile has ``left`` and ``right`` arrays of about ``MAX_NARROW_BASKET_SIZE`` items.
    """
    num_buckets = F.ceil(F.col("size") / MAX_NARROW_BASKET_SIZE)
    bucketed = members.select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), num_buckets).alias("own"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("other"),
    )
    return bucketed.groupBy(
        "basket",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
    ).agg(
        F.expr("collect_list(item) filter (where own <= other)").alias("left"),
        F.expr("collect_list(item) filter (where own > other)").alias("right"),
    )


def _count_pairs(members: DataFrame) -> DataFrame:
    """Return all item pairs with the number of ``baskets`` that they share."""
    partners = F.expr("if(low = high, slice(left, position + 2, size(left)), right)")
    return (
        _build_tiles(members)
        .select("*", F.posexplode("left").alias("position", "item"))
        .select("item", F.explode(partners).alias("partner"))
        .selectExpr(
            "least(item, partner) as item_a", "greatest(item, partner) as item_b"
        )
        .groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("baskets"))
    )


def _drop_deferred_members(members: DataFrame, deferred: DataFrame) -> DataFrame:
    """Return the wide baskets without their deferred items, with sizes recomputed."""
    return with_basket_sizes(
        _filter_wide_baskets(members)
        .select("basket", "item")
        .join(deferred, _MEMBER_KEYS, "left_anti")
    )


def _find_deferred_cooccurrences(
    candidates: DataFrame, members: DataFrame, deferred: DataFrame
) -> DataFrame:
    """Return each candidate once per basket that contains both items and is deferred for either."""
    deferred_baskets = deferred.groupBy("item").agg(
        F.collect_list("basket").alias("list")
    )
    probes = candidates
    for side in _PAIR_KEYS:
        probes = lookup(probes, deferred_baskets.toDF(side, f"{side}_out"), side)
    probes = probes.withColumn(
        "basket", F.explode(F.array_union("item_a_out", "item_b_out"))
    )
    for side in _PAIR_KEYS:
        wide_members = _filter_wide_baskets(members).select(
            "basket", F.col("item").alias(side)
        )
        probes = lookup(probes, wide_members, side, "basket", how="left_semi")
    return probes.select(*candidates.columns)


def find_frequent_pairs(members: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` whose ``baskets`` count is at least ``min_baskets``."""
    deferred = _select_deferred_members(members, min_baskets - 1)
    candidates = _count_pairs(
        _filter_narrow_baskets(members).unionByName(
            _drop_deferred_members(members, deferred)
        )
    )
    full_counts = (
        _find_deferred_cooccurrences(candidates, members, deferred)
        .groupBy(*_PAIR_KEYS)
        .agg((F.max("baskets") + F.count("*")).alias("baskets"))
    )
    frequent = candidates.unionByName(full_counts).filter(
        F.col("baskets") >= min_baskets
    )
    return frequent.groupBy(*_PAIR_KEYS).agg(F.max("baskets").alias("baskets"))


def _group_equivalent_items(members: DataFrame) -> DataFrame:
    """Group items that appear in exactly the same wide baskets.

    Each item gets its group's representative (``lowest``) and size (``weight``). A set of baskets
    is identified by a 128-bit hash, so it is never collected.
    """
    hashes = (
        F.expr(f"bit_xor(xxhash64({seed}, basket)) as hash_{seed}") for seed in (0, 1)
    )
    item_hashes = _filter_wide_baskets(members).groupBy("item").agg(*hashes)
    groups = item_hashes.groupBy("hash_0", "hash_1").agg(
        F.min("item").alias("lowest"), F.count("*").alias("weight")
    )
    return lookup(item_hashes, groups, "hash_0", "hash_1").select(
        "item", "lowest", "weight"
    )


def _join_equivalent_items(pairs: DataFrame, item_groups: DataFrame) -> DataFrame:
    for side in "ab":
        side_groups = item_groups.toDF(
            f"item_{side}", f"lowest_{side}", f"weight_{side}"
        )
        pairs = lookup(pairs, side_groups, f"item_{side}")
    return pairs


def _unpivot_pairs(pairs: DataFrame, count_expr_a: str, count_expr_b: str) -> DataFrame:
    return pairs.selectExpr(
        f"stack(2, item_a, {count_expr_a}, item_b, {count_expr_b}) as (item, count)"
    )


def count_neighbours(members: DataFrame) -> DataFrame:
    """Count the other items that share a basket with each ``item``, as ``neighbours``.

    In wide baskets, one item represents its group of equivalent items. Pairs that co-occur in the
    widest basket of either item are counted arithmetically, and only the remaining pairs are
    enumerated. Pairs from narrow baskets are added unless they were already counted.
    """
    with Scratch(members.sparkSession) as scratch:
        item_groups = scratch.keep(_group_equivalent_items(members))
        wide_members = scratch.keep(
            lookup(
                _filter_wide_baskets(members),
                item_groups.filter("item = lowest"),
                "item",
            )
        )
        deferred = scratch.keep(_select_deferred_members(wide_members, 1))
        deferred_counts = deferred.groupBy("basket").agg(
            F.sum("weight").alias("sitters")
        )
        wide_pairs = _count_pairs(
            _drop_deferred_members(wide_members, deferred)
        ).select(*_PAIR_KEYS)
        remaining_pairs = scratch.keep(
            wide_pairs.subtract(
                _find_deferred_cooccurrences(wide_pairs, wide_members, deferred)
            )
        )
        wide_counts = union_all(
            [
                lookup(wide_members, deferred_counts, "basket").selectExpr(
                    "item", "sitters as count"
                ),
                lookup(deferred, deferred_counts, "basket").selectExpr(
                    "item", "size - sitters - 1 count"
                ),
                _unpivot_pairs(
                    _join_equivalent_items(remaining_pairs, item_groups),
                    "weight_b",
                    "weight_a",
                ),
            ]
        )
        group_counts = wide_counts.groupBy("item").sum("count").toDF("lowest", "count")

        narrow_pairs = scratch.keep(
            _count_pairs(_filter_narrow_baskets(members)).select(*_PAIR_KEYS)
        )
        representative_pairs = _join_equivalent_items(
            narrow_pairs, item_groups
        ).selectExpr(
            "struct(item_a, item_b) as pair",
            "least(lowest_a, lowest_b) as item_a",
            "greatest(lowest_a, lowest_b) as item_b",
        )
        representative_pairs = scratch.keep(representative_pairs)
        already_counted = [
            _find_deferred_cooccurrences(representative_pairs, wide_members, deferred),
            lookup(representative_pairs, remaining_pairs, *_PAIR_KEYS, how="left_semi"),
        ]
        counts = [
            lookup(item_groups, group_counts, "lowest"),
            _unpivot_pairs(narrow_pairs, "1L", "1L"),
            _unpivot_pairs(union_all(already_counted).select("pair.*"), "-1L", "-1L"),
        ]
        totals = (
            union_all(counts).groupBy("item").agg(F.sum("count").alias("neighbours"))
        )
        return materialize(totals)
