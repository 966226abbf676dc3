"""Product recommendations based on the purchases of each customer's community.

Communities of similar customers are learned from all purchases. A product's score for a customer
blends its share of that community's purchases with its share of all purchases.

A product that the community never bought is scored by popularity alone. A customer's top products
across the catalogue are therefore among their top unpurchased community products and best sellers.
The cost is linear in the number of purchases, regardless of customer or product skew.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.communities import detect_communities
from salesmart.operators.frames import union_all
from salesmart.operators.gaps import find_first_free_positions
from salesmart.operators.joins import lookup
from salesmart.operators.ordered import running_totals
from salesmart.operators.winners import top_per_group
from salesmart.plans.mart import Mart
from salesmart.session import run_concurrently
from salesmart.storage.ranges import broadcast_if_small
from salesmart.storage.scratch import materialize

# Weight of the community component in a product's score.
_COMMUNITY_WEIGHT = 0.7
# Smooth small communities with this many pseudo-purchases, distributed by global popularity.
_PRIOR_PURCHASES = 50
# Cap on a customer's total influence: beyond this many products, each one is down-weighted.
_FULL_WEIGHT_PURCHASES = 20
# Fixed-point scale used to store weights as integers.
_WEIGHT_SCALE = 100_000

_PURCHASE_KEYS = ["customer_id", "product_id"]


class Recommendations(NamedTuple):
    """The model's ranked products per customer, and the best-seller baseline."""

    recommended: DataFrame
    best_sellers: DataFrame


def get_purchases(mart: Mart, cutoff: date) -> DataFrame:
    """Return one row per customer and purchased product.

    ``bought_before`` flags a sale before ``cutoff``, and ``bought_later`` flags a sale on or
    after it.
    """
    order_date = F.col("order_date")
    sales = mart.completed().sales()
    return materialize(
        sales.groupBy(*_PURCHASE_KEYS).agg(
            F.bool_or(order_date < cutoff).alias("bought_before"),
            F.bool_or(order_date >= cutoff).alias("bought_later"),
        )
    )


def _compute_popularity(past_purchases: DataFrame) -> DataFrame:
    """Compute each product's ``buyers``, ``share`` of purchases and popularity rank (``place``)."""
    products = past_purchases.groupBy("product_id").agg(
        F.count("*").alias("buyers"), F.lit(1).alias("one")
    )
    ranked = running_totals(
        products, ["buyers", "one"], [F.desc("buyers"), "product_id"]
    )
    return ranked.selectExpr(
        "product_id",
        "buyers",
        "buyers / buyers_overall as share",
        "one_before + 1 as place",
    )


def _weight_purchases(past_purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Add weights to the purchases. Rare products are a stronger signal of customer preference."""
    product_counts = past_purchases.groupBy("customer_id").agg(
        F.count("*").alias("owned")
    )
    influence = F.least(F.lit(1), _FULL_WEIGHT_PURCHASES / F.col("owned"))
    weights = {
        "say": influence,
        "customer_id_weight": -F.log("share") / F.col("owned"),
        "product_id_weight": influence * (1 - 1 / F.col("owned")),
    }
    with_products = lookup(
        past_purchases, products, "product_id", sampled=past_purchases
    )
    enriched = lookup(
        with_products, product_counts, "customer_id", sampled=past_purchases
    )
    return enriched.withColumns(
        {name: F.floor(w * _WEIGHT_SCALE) + 1 for name, w in weights.items()}
    )


def _recommend_best_sellers(
    edges: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the most popular products that each customer has not bought, with their ``share``."""
    unpurchased_ranks = materialize(
        find_first_free_positions(edges, ["customer_id"], "place", top_n)
    )
    with_products = lookup(
        unpurchased_ranks, products, "place", sampled=unpurchased_ranks
    )
    return materialize(with_products.select(*_PURCHASE_KEYS, "share"))


def _rank_community_products(edges: DataFrame, max_communities: int) -> DataFrame:
    """Return each community's products with their ``score`` and rank (``place``).

    ``unsold`` is the multiplier applied to the share of a product that the community never bought.
    """
    community_purchases = materialize(
        edges.groupBy("community", "product_id", "share").agg(
            (F.sum("say") / _WEIGHT_SCALE).alias("said")
        )
    )
    sizes = edges.groupBy("community").agg(
        (F.sum("say") / _WEIGHT_SCALE + _PRIOR_PURCHASES).alias("size")
    )
    sizes = broadcast_if_small(sizes, max_communities)
    popularity_factor = (
        1 - _COMMUNITY_WEIGHT + _COMMUNITY_WEIGHT * _PRIOR_PURCHASES / F.col("size")
    )
    score = popularity_factor * F.col("share") + _COMMUNITY_WEIGHT * F.col(
        "said"
    ) / F.col("size")
    scored = lookup(
        community_purchases, sizes, "community", sampled=community_purchases
    ).select(
        "community",
        "product_id",
        score.alias("score"),
        popularity_factor.alias("unsold"),
        F.expr("1 as one"),
    )
    ranked = running_totals(
        scored, ["one"], [F.desc("score"), "product_id"], ["community"]
    )
    return ranked.selectExpr(*scored.columns, "one_before + 1 as place").drop("one")


def recommend(bought: DataFrame, top_n: int = 5, passes: int = 3) -> Recommendations:
    """Recommend to each existing customer the top products that only other customers have bought.

    ``bought`` comes from :func:`get_purchases`; only purchases before its cutoff are used. The
    communities are refined in ``passes`` iterations over all purchases.
    """
    past_purchases = bought.filter("bought_before").select(*_PURCHASE_KEYS)
    popularity = materialize(_compute_popularity(past_purchases))
    # Community labels are product ids, so this also bounds the number of communities.
    num_products = popularity.count()
    products = broadcast_if_small(popularity, num_products)
    edges = materialize(_weight_purchases(past_purchases, products))
    best_sellers, memberships = run_concurrently(
        past_purchases.sparkSession,
        lambda: _recommend_best_sellers(edges, products, top_n),
        lambda: detect_communities(edges, "customer_id", "product_id", passes),
    )
    edges = edges.select(*_PURCHASE_KEYS, "share", "say")
    edges = materialize(lookup(edges, memberships, "customer_id", sampled=edges))
    rankings = materialize(_rank_community_products(edges, num_products))
    purchased_ranks = lookup(edges, rankings, "product_id", "community")
    purchased_ranks = materialize(
        purchased_ranks.select("customer_id", "community", "place")
    )
    unpurchased_ranks = find_first_free_positions(
        purchased_ranks, ["customer_id", "community"], "place", top_n
    )
    factors = broadcast_if_small(
        rankings.filter("place = 1").select("community", "unsold"), num_products
    )
    popular = lookup(
        best_sellers.join(memberships, "customer_id"), factors, "community"
    )
    candidates = [
        lookup(unpurchased_ranks, rankings, "community", "place"),
        popular.withColumn("score", F.expr("unsold * share")),
    ]
    scored = (
        union_all(candidates)
        .groupBy(*_PURCHASE_KEYS)
        .agg(F.max("score").alias("score"))
    )
    top_products = top_per_group(
        scored, ["customer_id"], [F.desc("score"), "product_id"], top_n, "rank"
    )
    ranked = top_products.selectExpr(
        "customer_id", "rank as product_rank", "product_id", "score"
    )
    return Recommendations(ranked, best_sellers.select(*_PURCHASE_KEYS))


def hit_counts(
    recommended: DataFrame, best_sellers: DataFrame, bought: DataFrame
) -> DataFrame:
    """Return one row counting the model and baseline recommendations that were later bought."""
    later_purchases = bought.filter("bought_later")
    outcomes = union_all([recommended, best_sellers]).join(
        later_purchases, _PURCHASE_KEYS, "left"
    )
    return outcomes.selectExpr(
        "count(product_rank) as recommendations",
        "count_if(bought_later and product_rank is not null) as model_hits",
        "count_if(bought_later and product_rank is null) as best_seller_hits",
    )
