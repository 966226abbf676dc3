"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Vectors are hash-partitioned into blocks, and each block is sorted once per dimension. A query scans
each sorted list in the direction given by the sign of its component, and computes the full score of
every vector it encounters. The values at the current depth give an upper bound for unseen vectors,
so the scan stops once that bound falls below the k-th best score. Block results are then merged.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.arrays import lengths_to_offsets
from salesmart.llm.batches import prepare_workers

# Queries are processed in batches of this size to share scans of the sorted lists.
_QUERY_BATCH_SIZE = 128
_MAX_EXACT_DOUBLE_INT = 2.0**53
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


class SortedLists:
    """An index over a block of integer vectors, with rows sorted ascending per dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self.scored = 0

    def _read(self, queries: np.ndarray, start: int, depth: int) -> np.ndarray:
        """Return the rows between two depths (sorted access), in each direction a query needs."""
        highest = self._rows[::-1][start:depth, (queries >= 0).any(axis=0)]
        lowest = self._rows[start:depth, (queries < 0).any(axis=0)]
        return np.concatenate([highest.ravel(), lowest.ravel()])

    def _bound(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return an upper bound on the score of vectors at ``depth`` or deeper in every list."""
        frontier = np.where(queries >= 0, self._values[-1 - depth], self._values[depth])
        return (queries * frontier).sum(axis=1)

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k rows and scores, ordered by descending score, then by row."""
        num_vectors = len(self._vectors)
        k = min(k, num_vectors)
        rows = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -np.inf, self._vectors.dtype)
        unseen = np.ones(num_vectors, bool)
        active = np.arange(len(queries))
        start, depth = 0, k
        while len(active):
            candidates = self._read(queries[active], start, depth)
            new_rows = np.unique(candidates[unseen[candidates]])
            unseen[new_rows] = False
            new_scores = queries[active] @ self._vectors[new_rows].T
            self.scored += new_scores.size
            rows[active], scores[active] = _merge_top_k(
                rows[active], scores[active], new_rows, new_scores
            )
            if not unseen.any():
                break
            # An unseen vector that ties the k-th score could still win the tie-break on id.
            active = active[self._bound(queries[active], depth) >= scores[active, -1]]
            start, depth = depth, 2 * depth
        return rows, scores


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``new_rows`` into each query's current top-k ``rows``."""
    num_queries, k = rows.shape
    query_idx, col_idx = np.nonzero(new_scores >= scores[:, -1:])
    all_query_idx = np.concatenate([np.repeat(np.arange(num_queries), k), query_idx])
    all_rows = np.concatenate([rows.ravel(), new_rows[col_idx]])
    all_scores = np.concatenate([scores.ravel(), new_scores[query_idx, col_idx]])
    order = np.lexsort((all_rows, -all_scores, all_query_idx))
    top_idx = order[
        lengths_to_offsets(np.bincount(all_query_idx))[:-1, None] + np.arange(k)
    ]
    return all_rows[top_idx], all_scores[top_idx]


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert embeddings to zero-padded matrices, with a dtype that keeps inner products exact."""
    embeddings = [table["embedding"].combine_chunks() for table in tables]
    lengths = [vectors.value_lengths().to_numpy() for vectors in embeddings]
    width = max(length.max(initial=1) for length in lengths)
    matrices = [np.zeros((len(vectors), width)) for vectors in embeddings]
    for matrix, vectors, length in zip(matrices, embeddings, lengths, strict=True):
        matrix[np.arange(width) < length[:, None]] = vectors.flatten().to_numpy()
    if max(np.abs(matrix).max() for matrix in matrices) < np.sqrt(
        _MAX_EXACT_DOUBLE_INT / width
    ):
        return matrices
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


def _search_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not block.num_rows:
        return _HITS_SCHEMA.empty_table()
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    query_vectors, vectors = _to_matrices(queries, block)
    index = SortedLists(vectors)
    # The search can return self-matches, so fetch extra rows and filter them out afterwards.
    self_match_counts = np.searchsorted(ids, query_ids, "right") - np.searchsorted(
        ids, query_ids
    )
    hits = []
    for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        rows, scores = index.search(
            query_vectors[batch], k + self_match_counts[batch].max()
        )
        not_self = ids[rows] != query_ids[batch, None]
        query_idx, hit_idx = np.nonzero(not_self & (not_self.cumsum(axis=1) <= k))
        columns = [
            query_ids[batch][query_idx],
            ids[rows[query_idx, hit_idx]],
            scores[query_idx, hit_idx],
        ]
        hits.append(
            pa.record_batch(
                [col.astype(np.int64) for col in columns], schema=_HITS_SCHEMA
            )
        )
    return pa.Table.from_batches(hits)


def quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` of valid rows, quantized as floor(scale * x)."""

    def quantize(component: Column) -> Column:
        # Spark's floor returns a long, which would clip very large components.
        scaled = component * scale
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("double")

    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x * scale) < float("inf"))
    return vectors.filter(F.isnotnull("vec_id") & is_finite).select(
        F.col("vec_id").cast("long"),
        F.transform(components, quantize).alias("embedding"),
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each duplicate row, since no more can be in the top ``k``."""
    counts = vectors.groupBy("vec_id", "embedding").count()
    copies = F.array_repeat("vec_id", F.least("count", F.lit(k)).cast("int"))
    return counts.select(F.explode(copies).alias("vec_id"), "embedding")


def _assign_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash rows into ``num_blocks`` blocks and replicate them for each block of the other side."""
    block_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_blocks)).cast("int")
    other_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    return df.withColumn(block_col, block_id).withColumn(other_col, other_block_ids)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    scale: int = 256,
    block_rows: int = 16384,
) -> DataFrame:
    """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    inner product after :func:`quantize_vectors` and must fit in a long. Ties go to the smaller id,
    and self-matches are excluded. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Short vectors are zero-padded, duplicate candidates are ranked
    separately, and queries are deduplicated. With fewer than ``k`` candidates, all are returned.

    Each task holds about ``block_rows`` vectors and as many queries, regardless of duplicate ids,
    vectors or rows.
    """

    def search(query_block: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(query_block, block, k)

    prepare_workers(vectors.sparkSession)
    num_query_blocks, num_blocks = (
        max(ceil(df.count() / block_rows), 1) for df in (queries, vectors)
    )
    distinct_queries = quantize_vectors(queries, scale).distinct()
    query_tiles = _assign_tiles(
        distinct_queries, "query_block", num_query_blocks, "block", num_blocks
    )
    candidates = _limit_duplicate_vectors(quantize_vectors(vectors, scale), k)
    vector_tiles = _assign_tiles(
        candidates, "block", num_blocks, "query_block", num_query_blocks
    )
    tiles = query_tiles.groupBy("query_block", "block").cogroup(
        vector_tiles.groupBy("query_block", "block")
    )
    hits = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
