"""Tests for the factorization machine and toxicity scoring on held-out data.

The insults and group names are made up for these tests.
"""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import jobs
from salesmart.llm.factorization import FactorizationMachine
from salesmart.llm.tables import read_table
from salesmart.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    create_df,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture
def machine():
    rng = np.random.default_rng(0)
    return FactorizationMachine(
        rng.normal(size=1), rng.normal(size=5), rng.normal(size=(5, 2))
    )


def test_factorization_machine_sums_pairwise_interactions(machine):
    active_features = [0, 2, 3]
    interactions = sum(
        machine.factors[a] @ machine.factors[b]
        for a, b in combinations(active_features, 2)
    )
    odds = np.exp(machine.bias + machine.weights[active_features].sum() + interactions)

    assert machine.probabilities(np.array([[1.0, 0, 1, 1, 0]])) == pytest.approx(
        odds / (1 + odds)
    )


def test_gradients_match_finite_differences(machine):
    features = np.array([[1.0, 0, 1, 1, 0], [1, 1, 0, 1, 1]])
    labels = np.array([1.0, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - machine.probabilities(features))).mean()

    parameters = (machine.bias, machine.weights, machine.factors)
    for values, gradient in zip(
        parameters, machine.gradients(features, labels), strict=True
    ):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_learns_feature_interactions_that_linear_model_cannot(spark):
    """Each insult is toxic for only one of two groups, so no single term predicts the label."""
    generator = TextGenerator()
    cases = [(i % 2, i // 2 % 2) for i in range(800)]
    texts = [
        f"{generator.text(10)} {('grubby', 'soggy')[insult]} {generator.text(5)} {('elves', 'orcs')[group]}"
        for insult, group in cases
    ]
    toxic = [int(insult == group) for insult, group in cases]
    docs = documents(spark, enumerate(texts))
    labels = create_df(spark, enumerate(toxic[:600]), LABEL_SCHEMA)

    def compute_accuracy(rank):
        scores = collect_by_doc_id(
            fit_toxicity(docs, labels, rank=rank).score(docs), "score"
        )
        return np.mean(
            [(scores[doc_id] >= 0.7) == toxic[doc_id] for doc_id in range(600, 800)]
        )

    assert compute_accuracy(rank=8) == 1
    assert compute_accuracy(rank=0) < 0.76


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark):
    generator = TextGenerator()
    train_rows = [
        (doc_id, generator.text(20) + " nitwit" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    edge_case_rows = [
        (None, "nitwit"),
        (300, None),
        (301, ""),
        (302, "hello"),
        (302, "hello"),
    ]
    long_rows = [
        (303, "calm words " * 200_000 + "NITWIT!"),
        (304, "calm words " * 200_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, train_rows + edge_case_rows + long_rows)
    )
    train_labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels = create_df(
        spark,
        [*train_labels, *train_labels[:5], (None, 1), (302, None), (300, 0), (999, 1)],
        LABEL_SCHEMA,
    )

    scored_rows = (
        fit_toxicity(docs, with_conflicting_columns(labels)).score(docs).collect()[200:]
    )

    assert [row.doc_id for row in scored_rows if row.score >= 0.7] == [None, 303]
    assert [row.doc_id for row in scored_rows if row.score < 0.2] == [
        300,
        301,
        302,
        302,
        304,
    ]


def test_empty_training_set_yields_neutral_scores(spark):
    docs = documents(spark, [(1, "anything")])

    model = fit_toxicity(documents(spark, []), create_df(spark, [], LABEL_SCHEMA))

    assert model.score(docs).collect() == [(1, 0.5)]
    assert model.score(documents(spark, [])).collect() == []


def test_job_has_high_recall_and_low_false_positive_rate_on_held_out_data(
    spark, large_dir
):
    scored_df = jobs.toxicity_scores(spark, large_dir)
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )

    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )

    # One in sixteen toxic labels belongs to a junk document that no longer contains its insults.
    assert positive_rate_by_label[1] >= 0.93
    assert (
        held_out_df.filter("toxic = 1 and quality = 1")
        .agg(F.avg("predicted"))
        .first()[0]
        >= 0.99
    )
    assert positive_rate_by_label[0] <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    scores = jobs.toxicity_scores(spark, small_dir).collect()
    is_held_out = F.col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_table(spark, small_dir, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, small_dir, "documents").repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    rerun_scores = collect_by_doc_id(
        jobs.toxicity_scores(spark, str(tmp_path)), "score"
    )

    assert rerun_scores == pytest.approx({row.doc_id: row.score for row in scores})
