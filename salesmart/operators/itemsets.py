"""Frequent itemset mining by pattern growth, with one pass per itemset size.

MLlib's FP-growth builds a tree as deep as the widest basket inside one task. Here the projected
baskets remain DataFrame rows, so Spark can partition and spill them as usual.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import union_all
from salesmart.operators.joins import lookup
from salesmart.storage.scratch import Scratch, materialize


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Extend the ``items`` prefix with each item of ``rest``, keeping only the suffix after it."""
    return (
        projected.select("*", F.posexplode("rest").alias("position", "item"))
        .filter("position + 1 < size(rest)")
        .groupBy(
            F.expr("array_append(items, item)").alias("items"),
            F.expr("slice(rest, position + 2, size(rest))").alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def _find_frequent_extensions(projected: DataFrame, min_baskets: int) -> DataFrame:
    return (
        projected.select("items", F.explode("rest").alias("item"), "baskets")
        .groupBy("items", "item")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def _prune(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Drop from ``rest`` the items that do not extend ``items`` to a frequent itemset."""
    prefix_extensions = extensions.groupBy("items").agg(
        F.collect_list("item").alias("useful")
    )
    return lookup(
        projected, prefix_extensions.filter("size(useful) > 1"), "items"
    ).select(
        "items",
        F.sort_array(F.array_intersect("rest", "useful")).alias("rest"),
        "baskets",
    )


def find_frequent_itemsets(members: DataFrame, min_baskets: int) -> DataFrame:
    """Return each sorted array of two or more ``items`` found in at least ``min_baskets`` baskets.

    Only frequent items are collected per basket. With a relative minimum support of s, there are at
    most (mean basket size) / s of those, however large the data or a single basket is.
    """
    frequent_items = (
        members.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    baskets = (
        lookup(members, frequent_items, "item", how="left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .selectExpr("slice(rest, 1, 0) as items", "rest", "1L as baskets")
    )
    results = []
    with Scratch(members.sparkSession) as scratch:
        while True:
            projected = scratch.keep(_extend_prefixes(baskets))
            extensions = materialize(_find_frequent_extensions(projected, min_baskets))
            results.append(extensions)
            if extensions.groupBy("items").count().filter("count > 1").isEmpty():
                return union_all(results).selectExpr(
                    "array_append(items, item) as items", "baskets"
                )
            baskets = _prune(projected, extensions)
