"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of passes is logarithmic in the length of the longest path, and the number of edges never
grows. A node's neighbours are aggregated to their minimum and joined back, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import explode_rows
from salesmart.operators.joins import lookup
from salesmart.storage.scratch import Scratch


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    relinked = lookup(edges, min_neighbours, "low", how="left", sampled=edges)
    return relinked.selectExpr("high", "coalesce(lowest, low) as low").distinct()


def _small_star(edges: DataFrame, materialized_edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to their minimum.

    ``materialized_edges`` are the edges before the large-star step, with the same higher endpoints.
    """
    relinked = lookup(
        edges, _lowest_neighbours(edges), "high", sampled=materialized_edges
    )
    return relinked.selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has no other edge."""
    endpoints = [
        {"node": F.col("high"), "is_high": True},
        {"node": F.col("low"), "is_high": False},
    ]
    nodes = edges.select(explode_rows(endpoints)).groupBy("node")
    return (
        nodes.agg(F.expr("bool_or(is_high) and count(*) > 1 as inner"))
        .filter("inner")
        .isEmpty()
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the lowest id in its component.

    Nodes that are their own root are omitted.
    """
    src_col, dst_col = edges.columns
    scratch = Scratch(edges.sparkSession)
    directed = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = scratch.keep(directed.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(_large_star(edges), edges))
    return edges.selectExpr("high as node", "low as root")
