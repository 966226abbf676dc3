"""Tests comparing the top-k threshold algorithm with brute-force search."""

import math
import random

import numpy as np
import pytest

from salesmart.llm import jobs
from salesmart.llm.top_k import SortedLists, top_k
from tests.compare import assert_matches_statement
from tests.llm.corpora import create_df, with_conflicting_columns

pytestmark = pytest.mark.side_by_side

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(queries, vectors, k):
    def quantize_valid_vectors(rows):
        return [
            (vec_id, [math.floor(256 * x) for x in vector])
            for vec_id, vector in rows
            if None not in (vec_id, vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    results = []
    for query_id, query in quantize_valid_vectors(queries):
        scored_candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in quantize_valid_vectors(vectors)
            if vec_id != query_id
        )
        top_matches = enumerate(scored_candidates[:k], start=1)
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in top_matches
        ]
    return sorted(results)


def search(spark, queries, vectors, k=5, **options):
    input_dfs = (
        with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA))
        for rows in (queries, vectors)
    )
    return sorted(top_k(*input_dfs, k, **options).collect())


@pytest.mark.parametrize(
    "values", [[-1 / 256, 0.0, 1 / 256], np.linspace(-1, 1, 999).tolist()]
)
def test_matches_brute_force_with_small_blocks_and_ties(spark, values):
    rng = random.Random(0)
    vectors = [(vec_id, rng.choices(values, k=3)) for vec_id in range(600)]

    actual = search(spark, vectors[::4], vectors, block_rows=70)

    assert actual == brute_force_top_k(vectors[::4], vectors, 5)


def test_search_terminates_early_when_threshold_is_reached():
    rng = np.random.default_rng(0)
    vectors, queries = (
        np.floor(rng.normal(0, 100, (count, 3))) for count in (20_000, 10)
    )
    index = SortedLists(vectors)

    _, scores = index.search(queries, 5)

    assert (scores == -np.sort(-queries @ vectors.T)[:, :5]).all()
    assert index.scored < 0.3 * len(queries) * len(vectors)


def test_edge_case_vectors_are_dropped_padded_or_scored_exactly(spark):
    vectors = [
        (0, [0.5, -0.5]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
        (5, []),
        (6, [0.25]),
        (7, [0.0, 0.0]),
        (8, [-0.001, 0.001, 9.0]),
        (9, [2.0**45 + 1 / 128, 1 / 256]),
    ]
    with_duplicate = [*vectors, (0, [0.5, -0.5])]

    assert search(spark, vectors, with_duplicate, k=10) == brute_force_top_k(
        vectors, with_duplicate, 10
    )


def test_deduplicates_queries(spark):
    vectors = [(vec_id, [vec_id / 10]) for vec_id in range(1, 9)]

    assert search(spark, vectors[:1] * 3, vectors) == brute_force_top_k(
        vectors[:1], vectors, 5
    )


def test_matches_brute_force_with_duplicate_rows_and_skewed_ids(spark):
    rng = random.Random(0)
    unique_vectors = [
        (vec_id, [rng.uniform(-1, 1), rng.uniform(-1, 1)]) for vec_id in range(100)
    ]
    hot_key_vectors = [
        (4, [rng.uniform(-1, 1), rng.uniform(-1, 1)]) for _ in range(200)
    ]
    vectors = [*unique_vectors, *hot_key_vectors, *[(7, [1.5, 0.5])] * 3000]

    actual = search(spark, unique_vectors[::4], vectors, block_rows=300)

    assert actual == brute_force_top_k(unique_vectors[::4], vectors, 5)


def test_returns_no_rows_without_queries_or_candidates(spark):
    one_row = [(1, [1.0])]

    assert (
        search(spark, [], one_row)
        == search(spark, one_row, [])
        == search(spark, one_row, one_row)
        == []
    )


def test_job_matches_reference_sql(spark, large_dir):
    result_df = jobs.nearest_vectors(spark, large_dir)

    assert_matches_statement(result_df, jobs.nearest_vectors, large_dir)
