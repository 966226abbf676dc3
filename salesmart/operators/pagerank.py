"""Weighted PageRank on the item co-occurrence graph defined by shared baskets.

Item-to-item edges are never materialized. An item's neighbour contribution is the sum, over its
baskets, of all member values minus its own, so the cost is linear in the basket-item pairs.

The weights W are symmetric, so with score = strength * y the ranks solve the positive definite
system (strength - damping * W) y = (1 - damping) / n. The conjugate gradient method solves it in
a fraction of the iterations that power iteration needs.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup
from salesmart.operators.resident import can_broadcast_nodes, held_by
from salesmart.storage.scratch import Scratch, materialize

_MAX_PASSES = 200

# Takes each item's ``direction`` and returns the links with its per-basket sum as ``pooled``.
_Pool = Callable[[DataFrame], DataFrame]


def _pool_by_joins(links: DataFrame, directions: DataFrame) -> DataFrame:
    baskets = lookup(links, directions, "item").groupBy("basket")
    return lookup(links, baskets.agg(F.sum("direction").alias("pooled")), "basket")


def _pool_by_broadcast(links: DataFrame, directions: DataFrame) -> DataFrame:
    basket_sum = F.sum("direction").over(Window.partitionBy("basket"))
    return links.join(F.broadcast(directions), "item").withColumn("pooled", basket_sum)


@contextmanager
def _pooling_strategy(links: DataFrame, items: int) -> Iterator[_Pool]:
    if can_broadcast_nodes(items):
        with held_by(links.select("basket", "item"), "basket") as cached_links:
            yield partial(_pool_by_broadcast, cached_links)
    else:
        yield partial(_pool_by_joins, links)


def _with_matvec_product(state: DataFrame, pool_fn: _Pool, damping: float) -> DataFrame:
    """Add ``image``: the product of the system matrix and the ``direction`` vector."""
    links = pool_fn(state.select("item", "direction"))
    item_sums = links.groupBy("item").agg(F.sum("pooled").alias("pooled"))
    neighbour_sum = F.expr("pooled - baskets * direction")
    matvec = F.expr("strength * direction") - damping * neighbour_sum
    return state.join(item_sums, "item").withColumn("image", matvec).drop("pooled")


def _solve(
    items: DataFrame, pool_fn: _Pool, damping: float, tolerance: float, scratch: Scratch
) -> DataFrame:
    num_items, total_strength = items.agg(
        F.count("*"), F.sum(F.col("strength").cast("double"))
    ).first()
    if not num_items:
        return items.select("item", "strength", F.lit(0.0).alias("score"))

    # Initialize scores in proportion to strength. They sum to 1, which every iteration preserves.
    teleport = (1 - damping) / num_items
    state = items.withColumn("score", F.col("strength") / total_strength).withColumns(
        {"residual": teleport - (1 - damping) * F.col("score"), "direction": F.lit(0.0)}
    )
    previous_norm_sq = float("inf")
    for _ in range(_MAX_PASSES):
        max_residual, norm_sq = state.selectExpr(
            "max(abs(residual))", "sum(residual * residual / strength)"
        ).first()
        if max_residual <= tolerance * teleport:
            return state.select("item", "strength", "score")
        direction = F.expr("residual / strength") + norm_sq / previous_norm_sq * F.col(
            "direction"
        )
        state = scratch.keep(
            _with_matvec_product(
                state.withColumn("direction", direction), pool_fn, damping
            )
        )
        step_size = norm_sq / state.selectExpr("sum(direction * image)").first()[0]
        state = state.withColumns(
            {
                "score": F.col("score") + step_size * F.expr("strength * direction"),
                "residual": F.col("residual") - step_size * F.col("image"),
            }
        )
        previous_norm_sq = norm_sq
    raise ArithmeticError(f"PageRank did not converge in {_MAX_PASSES} passes")


def basket_pagerank(
    basket_items: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``strength`` and PageRank ``score`` for each ``item`` sharing a basket with another.

    ``basket_items`` has the columns ``basket``, ``item`` and the basket's ``size``. Iteration stops
    once no residual exceeds ``tolerance`` times the system's right-hand side. The inverse of the
    system matrix has no negative entries, so every score is then within that relative tolerance.
    """
    links = basket_items.filter("size > 1")
    with Scratch(basket_items.sparkSession) as scratch:
        items = scratch.keep(
            links.groupBy("item").agg(
                F.count("*").alias("baskets"),
                F.sum(F.col("size") - 1).alias("strength"),
            )
        )
        with _pooling_strategy(links, items.count()) as pool_fn:
            return materialize(_solve(items, pool_fn, damping, tolerance, scratch))
