"""Toxicity scoring with a factorization machine over hashed terms.

A term is a word or word prefix, a count or density threshold reached by either, or a text length
threshold. Terms are binary presence features, so a long text does not dilute an insult. Besides a
weight per term, the model learns pairwise interactions, such as an insult co-occurring with the
name of a group when either alone is harmless.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm import factorization
from salesmart.llm.arrays import HashIndex, mix64, offsets_to_parent_indices
from salesmart.llm.batches import flat_map_texts, map_texts
from salesmart.llm.factorization import FactorizationMachine
from salesmart.llm.words import Words
from salesmart.storage.scratch import Scratch

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_TERM_COUNT_THRESHOLDS = (1, 2, 4)
_WORDS_PER_OCCURRENCE = (64, 256)
_WORD_COUNT_THRESHOLDS = 2 ** np.arange(3, 16, dtype=np.uint64)
_TERM_BITS = 40
# Critical value of the G-test at p = 0.0001.
_G_TEST_THRESHOLD = 15.1


def _iter_term_occurrences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes for all words, stems and length thresholds reached."""
    text_indices = offsets_to_parent_indices(words.bounds)
    word_lengths = words.ends - words.starts
    yield text_indices, words.hashes()
    for stem_length in _STEM_LENGTHS:
        word_indices = np.flatnonzero(word_lengths >= stem_length)
        yield text_indices[word_indices], ~words.hashes(word_indices, stem_length)
    matching_texts, threshold_indices = np.nonzero(
        np.diff(words.bounds)[:, None] >= _WORD_COUNT_THRESHOLDS
    )
    yield matching_texts, mix64(~_WORD_COUNT_THRESHOLDS[threshold_indices])


def hash_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct terms as parallel arrays of text indices and term hashes."""
    words = Words(texts)
    keys = [
        text_indices << _TERM_BITS | (hashes >> 64 - _TERM_BITS).view(np.int64)
        for text_indices, hashes in _iter_term_occurrences(words)
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    spacing = np.diff(words.bounds)[keys >> _TERM_BITS] / counts
    masks = [counts >= n for n in _TERM_COUNT_THRESHOLDS] + [
        spacing <= n for n in _WORDS_PER_OCCURRENCE
    ]
    keys = np.concatenate([keys[mask] ^ level for level, mask in enumerate(masks)])
    return keys >> _TERM_BITS, keys & (1 << _TERM_BITS) - 1


def _build_presence_matrix(texts: list[str], vocabulary: HashIndex) -> np.ndarray:
    """Build a boolean document-term matrix over ``vocabulary``."""
    text_indices, terms = hash_terms(texts)
    positions, feature_indices = vocabulary.find(terms)
    matrix = np.zeros((len(texts), len(vocabulary)), bool)
    matrix[text_indices[positions], feature_indices] = True
    return matrix


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hashed terms and the factorization machine trained on it."""

    terms: HashIndex
    machine: FactorizationMachine

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns and ``score``, the probability the whole ``text`` is toxic.

        Null and empty texts score like any text with no known terms. Each input row produces one
        output row, including duplicates and null ids, and no shuffle is needed.
        """

        def score_batch(texts: list[str]) -> list:
            return [
                self.machine.probabilities(
                    _build_presence_matrix(texts, self.terms).astype(np.float64)
                )
            ]

        return map_texts(docs, score_batch, "score double", keep)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct (``text``, ``toxic``) pairs by a hash of the id."""
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter("toxic in (0, 1)")
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(max_rows)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return labelled.select(
        F.coalesce("text", F.lit("")).alias("text"), "toxic"
    ).distinct()


def _count_terms(sample: DataFrame) -> DataFrame:
    """Count the ``texts`` and ``toxic`` texts containing each term that occurs in multiple texts."""

    def extract_terms(texts: list[str]) -> tuple[np.ndarray, list]:
        text_indices, terms = hash_terms(texts)
        return text_indices, [terms]

    by_term = flat_map_texts(sample, extract_terms, "term long", ["toxic"]).groupBy(
        "term"
    )
    return by_term.agg(
        F.count("*").alias("texts"), F.sum("toxic").alias("toxic")
    ).filter("texts > 1")


def _g_statistic(num_rows: int, positives: int) -> Column:
    """Compute a term's G statistic from its ``texts`` and ``toxic`` document frequencies."""
    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    cells = [
        (toxic_freq, doc_freq * positives),
        (doc_freq - toxic_freq, doc_freq * (num_rows - positives)),
        (positives - toxic_freq, (num_rows - doc_freq) * positives),
        (
            num_rows - doc_freq - positives + toxic_freq,
            (num_rows - doc_freq) * (num_rows - positives),
        ),
    ]
    return 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed * num_rows / margin_product)
        ).otherwise(0)
        for observed, margin_product in cells
    )


def _vocabulary(
    counts: DataFrame, g_statistic: Column, max_predictive: int, max_common: int
) -> np.ndarray:
    """Select the most predictive terms, plus the most common, which may matter in interactions."""
    predictive = counts.filter(g_statistic >= _G_TEST_THRESHOLD).orderBy(
        g_statistic.desc(), "term"
    )
    common = counts.orderBy(F.desc("texts"), "term")
    selected = predictive.select("term").take(max_predictive) + common.select(
        "term"
    ).take(max_common)
    return np.unique(np.array([row.term for row in selected], np.int64))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 40_000,
    predictive_terms: int = 4096,
    common_terms: int = 256,
    rank: int = 8,
    steps: int = 1500,
    sparsity: float = 0.1,
) -> ToxicityModel:
    """Train on the texts in ``docs`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    At most ``max_rows`` labelled texts are used. Spark counts their terms and encodes each text as
    a bit vector over at most ``predictive_terms + common_terms`` terms; only those vectors are
    collected for the ``steps`` of gradient descent. ``rank`` is the latent factor dimension, and 0
    gives a linear model.

    Null ids and labels are ignored, and texts are deduplicated per label. With no training data,
    every text scores 0.5.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.keep(_sample_labelled_texts(docs, labels, max_rows))
        num_rows, positives = sample.agg(
            F.count("*"), F.count_if(F.col("toxic") == 1)
        ).first()
        counts = scratch.keep(_count_terms(sample))
        g_statistic = _g_statistic(num_rows, positives)
        terms = HashIndex(
            _vocabulary(counts, g_statistic, predictive_terms, common_terms)
        )

        def pack_features(texts: list[str]) -> list:
            return [
                list(
                    map(
                        bytes, np.packbits(_build_presence_matrix(texts, terms), axis=1)
                    )
                )
            ]

        hashed = sample.withColumn("draw", F.xxhash64("text", "toxic"))
        encoded = map_texts(hashed, pack_features, "bits binary", ["draw", "toxic"])
        examples = encoded.orderBy("draw").limit(max_rows).toArrow()
    packed = np.frombuffer(b"".join(examples["bits"].to_pylist()), np.uint8)
    packed = packed.reshape(examples.num_rows, (len(terms) + 7) // 8)
    targets = examples["toxic"].to_numpy().astype(np.float32)
    machine = factorization.fit(packed, targets, len(terms), rank, steps, sparsity)
    return ToxicityModel(terms, machine)
