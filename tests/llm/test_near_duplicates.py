"""Tests for near-duplicate signatures and clusters against brute-force pairwise comparison."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from salesmart.llm import documents as document_joins
from salesmart.llm import jobs, near_duplicates
from salesmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from salesmart.llm.probminhash import (
    build_shingle_sets,
    compute_signatures,
    similarity,
    similarity_bounds,
)
from salesmart.llm.tables import read_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    with_task_failures,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side


def weighted_shingles(text):
    words = re.findall(r"[^\W_]+", text.casefold())
    counts = Counter(" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    xs, ys = (np.array([weights.get(j, 0) for j in x | y]) for weights in (x, y))
    return sum(1 / np.maximum(xs / x[i], ys / y[i]).sum() for i in x.keys() & y.keys())


def brute_force_clusters(texts):
    """Map each document ID to the lowest ID in its connected component of the similarity graph."""
    shingle_sets = {doc_id: weighted_shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: doc_id for doc_id in texts}
    for (left_id, x), (right_id, y) in combinations(shingle_sets.items(), 2):
        if (
            clusters[left_id] == clusters[right_id]
            or sum(x[i] for i in x.keys() & y.keys()) < len(x) / 2
        ):
            continue
        is_unweighted = sum(x.values()) + sum(y.values()) == len(x) + len(y)
        jaccard = (
            len(x.keys() & y.keys()) / len(x | y)
            if is_unweighted
            else probability_jaccard(x, y)
        )
        if jaccard >= 0.8:
            low, high = sorted([clusters[left_id], clusters[right_id]])
            clusters = {
                doc_id: low if root == high else root
                for doc_id, root in clusters.items()
            }
    return clusters


@pytest.fixture(scope="module")
def repetitive_texts():
    generator = TextGenerator()
    a, b, c = (generator.text(12) + " " for _ in range(3))
    return [a + b, a * 20 + b, a * 3 + b * 9 + c, a + b + c, c]


def test_similarity_matches_probability_jaccard_and_respects_upper_bound(
    repetitive_texts,
):
    shingle_sets = build_shingle_sets(repetitive_texts, 5)
    reference_sets = list(map(weighted_shingles, repetitive_texts))

    for i, x in enumerate(reference_sets):
        expected = np.array([probability_jaccard(x, y) for y in reference_sets])
        assert [
            similarity(shingle_sets[i], shingle_sets[j]) for j in range(5)
        ] == pytest.approx(expected)
        assert (
            similarity_bounds(shingle_sets[i], shingle_sets) >= expected - 1e-12
        ).all()


def test_signature_agreement_approximates_similarity(repetitive_texts):
    shingle_sets = build_shingle_sets(repetitive_texts, 5)
    signatures = compute_signatures(shingle_sets, 8192)

    for i, j in combinations(range(5), 2):
        agreement = np.mean(signatures[i] == signatures[j])
        assert agreement == pytest.approx(
            similarity(shingle_sets[i], shingle_sets[j]), abs=0.02
        )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        "one",
        "",
        *(
            TextGenerator(num_words).text(num_words)
            for num_words in (4, 5, 6, 300, 40_000)
        ),
    ]

    unbatched_signatures = [
        compute_signatures(build_shingle_sets([text], 5), 125)[0] for text in texts
    ]

    assert (
        compute_signatures(build_shingle_sets(texts, 5), 125) == unbatched_signatures
    ).all()


def test_clusters_match_brute_force_with_skewed_buckets_chains_and_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 8000)
    monkeypatch.setattr(document_joins, "MAX_BROADCAST_VALUES", 0)
    generator = TextGenerator()
    base = generator.text(100)
    passage = generator.text(60)
    chain = [generator.text(80)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 1))
    base_variants = [
        generator.edited(base, generator.random.randint(1, 4)) for _ in range(200)
    ]
    shared_passage_texts = [
        f"{passage} {generator.text(generator.random.randint(6, 40))}"
        for _ in range(100)
    ]
    corpus = chain + base_variants + shared_passage_texts + [chain[3]] * 50
    texts = dict(
        zip(generator.random.sample(range(9999), len(corpus)), corpus, strict=True)
    )

    actual = near_duplicate_classes(with_task_failures(documents(spark, texts.items())))

    assert collect_by_doc_id(actual, "class_id") == brute_force_clusters(texts)


def test_handles_edge_case_rows_and_ties_and_preserves_extra_columns(spark):
    generator = TextGenerator()
    at_threshold = generator.words(14)
    below_threshold = generator.words(23)
    long_text = generator.text(150_000)
    expected = [
        (None, "no id"),
        (None, "nor here"),
        (1, None),
        (3, "?!"),
        (4, "..."),
        (6, "twice"),
    ]
    expected += [
        (7, " ".join(at_threshold)),
        (9, " ".join(below_threshold)),
        (10, " ".join(below_threshold[:19])),
        (11, long_text),
    ]
    expected += [(13, long_text[:600_000] + generator.text(70_000))]
    duplicates = [
        (0, "No, ID!"),
        (2, ""),
        (5, "?!"),
        (6, "twice"),
        (8, " ".join(at_threshold[:12])),
    ]
    docs = documents(
        spark, [*duplicates, (12, generator.edited(long_text, 500)), *expected]
    )

    actual = drop_near_duplicates(with_conflicting_columns(docs)).collect()

    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert {row[name] for row in actual for name in CONFLICTING_COLUMNS} == {"mine"}


def test_empty_input_produces_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_job_matches_brute_force_clusters(spark, medium_dir):
    expected = brute_force_clusters(
        collect_by_doc_id(read_table(spark, medium_dir, "documents"), "text")
    )

    actual = jobs.near_duplicates(spark, medium_dir).collect()

    assert sorted(actual) == sorted(
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    )
