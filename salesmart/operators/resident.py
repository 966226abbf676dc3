"""Partitioning and caching of graph links for iterative algorithms.

The links are shuffled once, by the node on one side, and cached. Each iteration broadcasts one value
per node on the other side. That side must be small, which also bounds the links per partition key.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from salesmart.operators.sizing import task_count
from salesmart.storage import ranges

# A link has only a few numeric columns, so this many fit in the memory of one typical row.
_LINKS_PER_ROW = 4


def can_broadcast_nodes(num_nodes: int) -> bool:
    """Return whether one value per node fits within the broadcast limit."""
    return num_nodes <= ranges.MAX_BROADCAST_IDS


@contextmanager
def held_by(links: DataFrame, node: str) -> Iterator[DataFrame]:
    """Partition and cache the links within the context, so grouping by ``node`` needs no shuffle."""
    num_partitions = task_count(links.sparkSession, links.count() // _LINKS_PER_ROW)
    cached_links = (
        links.repartition(num_partitions, node).sortWithinPartitions(node).persist()
    )
    try:
        # Materialize the cache: the planner only sees its partitioning once it has been computed.
        cached_links.count()
        yield cached_links
    finally:
        cached_links.unpersist()
