"""Community detection in a bipartite graph by label propagation (Barber and Clark, 2009).

The two sides are updated alternately. Each node joins the community whose edge weight most exceeds
the weight expected from that community's size. Every pass uses every edge, and its cost is linear
in the number of edges, regardless of degree skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup
from salesmart.operators.resident import can_broadcast_nodes, held_by
from salesmart.storage.scratch import Scratch, materialize

_BEST_COMMUNITY_EXPR = (
    "min_by(community, (received * share - weight, community)) as community"
)


def _sum_votes(votes: DataFrame, node_col: str) -> DataFrame:
    return votes.groupBy(node_col, "community").agg(
        F.sum(f"{node_col}_weight").alias("weight")
    )


def _compute_community_shares(
    votes: DataFrame, weight_col: str, total_weight: int
) -> DataFrame:
    return votes.groupBy("community").agg(
        (F.sum(weight_col) / total_weight).alias("share")
    )


def _assign_communities(
    votes: DataFrame, node_col: str, total_weight: int, scratch: Scratch
) -> DataFrame:
    """Assign each node a ``community``. Ties go to the lower label."""
    vote_totals = scratch.keep(_sum_votes(votes, node_col))
    node_totals = vote_totals.groupBy(node_col).agg(F.sum("weight").alias("received"))
    shares = _compute_community_shares(vote_totals, "weight", total_weight)
    candidates = lookup(
        lookup(vote_totals, shares, "community", sampled=vote_totals),
        node_totals,
        node_col,
    )
    return candidates.groupBy(node_col).agg(F.expr(_BEST_COMMUNITY_EXPR))


def _assign_communities_small(
    vote_totals: DataFrame, shares: DataFrame, node_col: str
) -> DataFrame:
    """Like :func:`_assign_communities`, for when ``shares`` is small enough to broadcast."""
    node_total = F.sum("weight").over(Window.partitionBy(node_col))
    candidates = vote_totals.filter(F.isnotnull(node_col)).withColumn(
        "received", node_total
    )
    return (
        candidates.join(F.broadcast(shares), "community")
        .groupBy(node_col)
        .agg(F.expr(_BEST_COMMUNITY_EXPR))
    )


def _total_weights(edges: DataFrame, *node_cols: str) -> tuple[int, ...]:
    return edges.agg(*(F.sum(f"{node_col}_weight") for node_col in node_cols)).first()


def _propagate_with_joins(
    edges: DataFrame, member_col: str, item_col: str, passes: int, scratch: Scratch
) -> DataFrame:
    member_total, item_total = _total_weights(edges, member_col, item_col)
    member_labels = _assign_communities(
        edges.withColumn("community", F.col(item_col)),
        member_col,
        member_total,
        scratch,
    )
    for _ in range(passes):
        member_votes = lookup(edges, member_labels, member_col, sampled=edges)
        item_labels = _assign_communities(member_votes, item_col, item_total, scratch)
        item_votes = lookup(edges, item_labels, item_col, sampled=edges)
        member_labels = _assign_communities(
            item_votes, member_col, member_total, scratch
        )
    return member_labels


def _propagate_with_broadcast(
    edges: DataFrame, member_col: str, item_col: str, passes: int, scratch: Scratch
) -> DataFrame:
    """Propagate labels over edges partitioned by member, shuffling only the items' vote totals."""
    member_total, item_total = _total_weights(edges, member_col, item_col)

    def assign_member_labels(votes: DataFrame) -> DataFrame:
        shares = _compute_community_shares(votes, f"{member_col}_weight", member_total)
        return _assign_communities_small(
            _sum_votes(votes, member_col), shares, member_col
        )

    member_labels = assign_member_labels(edges.withColumn("community", F.col(item_col)))
    for _ in range(passes):
        vote_totals = scratch.keep(
            _sum_votes(edges.join(member_labels.hint("merge"), member_col), item_col)
        )
        item_labels = _assign_communities_small(
            vote_totals,
            _compute_community_shares(vote_totals, "weight", item_total),
            item_col,
        )
        member_labels = assign_member_labels(
            edges.join(F.broadcast(scratch.keep(item_labels)), item_col)
        )
    return member_labels


def detect_communities(
    edges: DataFrame, member_col: str, item_col: str, passes: int
) -> DataFrame:
    """Assign each member a ``community``, starting from one community per item.

    Each edge has both ids and the weights used to label each endpoint: ``<member_col>_weight`` and
    ``<item_col>_weight``. Weights are positive integers, so sums do not depend on row order.
    """
    edges = edges.select(
        member_col, item_col, f"{member_col}_weight", f"{item_col}_weight"
    )
    with Scratch(edges.sparkSession) as scratch:
        if not can_broadcast_nodes(edges.select(item_col).distinct().count()):
            return materialize(
                _propagate_with_joins(edges, member_col, item_col, passes, scratch)
            )
        with held_by(edges, member_col) as partitioned_edges:
            return materialize(
                _propagate_with_broadcast(
                    partitioned_edges, member_col, item_col, passes, scratch
                )
            )
