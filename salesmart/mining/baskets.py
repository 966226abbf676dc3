"""Market basket analysis. A basket is a completed order's distinct products, even unknown ones."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import ratio
from salesmart.operators.cooccurrence import (
    find_frequent_pairs,
    count_neighbours,
    with_basket_sizes,
)
from salesmart.operators.itemsets import find_frequent_itemsets
from salesmart.operators.joins import lookup
from salesmart.operators.pagerank import basket_pagerank
from salesmart.plans.current import current_orders
from salesmart.session import run_concurrently
from salesmart.sources.landing import Sources
from salesmart.storage.scratch import materialize


def build_basket_members(sources: Sources) -> DataFrame:
    """Materialize one row per ``basket`` and ``item``, with the basket's ``size``, for reuse."""
    completed = current_orders(sources.orders).filter("completed").select("order_id")
    items = sources.order_items.filter("product_id is not null")
    members = (
        lookup(items, completed, "order_id").select("order_id", "product_id").distinct()
    )
    return materialize(with_basket_sizes(members.toDF("basket", "item")))


def _count_baskets(members: DataFrame) -> int:
    """Count baskets without shuffling their ids, given that a basket of size k has k rows."""
    size_counts = members.groupBy("size").count()
    return size_counts.selectExpr("coalesce(sum(count div size), 0)").first()[0]


def compute_pair_affinity(members: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute support, confidence and lift for product pairs in at least ``min_baskets`` baskets."""
    pairs = find_frequent_pairs(members, min_baskets).toDF(
        "product_a", "product_b", "pair_baskets"
    )
    item_counts = members.groupBy("item").count()
    for side in "ab":
        pairs = lookup(
            pairs,
            item_counts.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    confidence = ratio("pair_baskets", "baskets_a")
    return pairs.withColumns(
        {
            "confidence_a_to_b": confidence,
            "confidence_b_to_a": ratio("pair_baskets", "baskets_b"),
            "lift": ratio(confidence * _count_baskets(members), "baskets_b"),
        }
    )


def find_frequent_product_sets(
    members: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Return itemsets of two or more products that meet both thresholds, with basket counts."""
    num_baskets = _count_baskets(members)
    threshold = max(min_baskets, math.ceil(num_baskets * min_support))
    return find_frequent_itemsets(members.filter("size > 1"), threshold).select(
        F.array_join("items", ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
        ratio("baskets", F.lit(num_baskets)).alias("support"),
    )


def compute_product_centrality(members: DataFrame) -> DataFrame:
    """Compute each product's degree, strength and PageRank in the co-purchase graph."""
    degrees, ranks = run_concurrently(
        members.sparkSession,
        lambda: count_neighbours(members),
        lambda: basket_pagerank(members),
    )
    return degrees.join(ranks, "item").withColumnRenamed("item", "product_id")
