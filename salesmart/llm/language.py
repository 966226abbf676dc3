"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is a distribution over hashed character n-grams. A text is modelled as a sequence of
short spans, each drawn from one language, and expectation-maximisation (EM) estimates the mixture
proportions. A language is selected for a text only if it improves the log likelihood by more than
a penalty. A uniform distribution represents all languages not seen in training; it is never
selected, but it lowers the score.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from salesmart.llm.batches import (
    map_texts,
    prepare_workers,
    sanitized_text,
    slice_batches,
)
from salesmart.llm.words import to_code_points, folding

UNDETERMINED = "und"
_NGRAM_ORDERS = (2, 4)
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPAN_CHARS = 32
# Lower and upper bounds on the probability mass reserved for unseen n-grams.
_UNSEEN_MASS_BOUNDS = (0.01, 0.5)
# Log likelihood gain required to add a language, on top of the Bayesian information criterion.
_LANGUAGE_PENALTY = 10.0
_TOLERANCE, _MAX_PASSES = 1e-3, 100
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


def _hash_ngrams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the bucket of the n-gram ending at each character, per order, and the text offsets.

    Letters are lowercased and each run of other characters collapses to one separator. N-grams are
    zero-padded at the start of a text, so adjacent texts do not affect each other.
    """
    code_points, offsets = to_code_points(texts)
    letters = folding("LM").take(code_points[:-1])
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[offsets[:-1]] = True
    letters = letters[keep_mask]
    offsets = lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )
    rolling_hash, buckets = np.zeros_like(letters), []
    for order in range(1, max(_NGRAM_ORDERS) + 1):
        rolling_hash = np.roll(rolling_hash, 1)
        rolling_hash[offsets[:-1]] = 0
        rolling_hash = (rolling_hash + letters + np.uint32(order)) * _HASH_MULTIPLIER
        if order in _NGRAM_ORDERS:
            buckets.append((rolling_hash >> (32 - _BUCKET_BITS)).astype(np.intp))
    return buckets, offsets


@dataclass(frozen=True)
class _Spans:
    """The likelihood of each span (column) in each language (row), and the span count per text."""

    likelihoods: np.ndarray
    sizes: np.ndarray

    def of(self, text_mask: np.ndarray) -> "_Spans":
        return _Spans(
            self.likelihoods[:, np.repeat(text_mask, self.sizes)], self.sizes[text_mask]
        )

    def _totals(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.sizes)[:-1], axis=-1)

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(shares, self.sizes, axis=1)

    def expected_shares(self, shares: np.ndarray) -> np.ndarray:
        """Run one EM iteration and return the updated shares."""
        joint = self._joint(shares)
        return self._totals(joint / joint.sum(axis=0)) / self.sizes

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fit each text's shares of its allowed languages; return them with its log likelihood."""
        shares = allowed / allowed.sum(axis=0)
        unconverged = np.arange(len(self.sizes))
        spans = self
        for _ in range(_MAX_PASSES):
            updated = spans.expected_shares(shares[:, unconverged])
            changed = np.abs(updated - shares[:, unconverged]).max(axis=0) > _TOLERANCE
            shares[:, unconverged] = updated
            if not changed.any():
                break
            unconverged = unconverged[changed]
            spans = spans.of(changed)
        return shares, self._totals(np.log(self._joint(shares).sum(axis=0)))


def _estimate_mixtures(spans: _Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shares of its selected languages and expected shares of all languages.

    Languages are tried greedily in descending order of unrestricted share, stopping once even the
    unrestricted mixture cannot gain more than the penalty. The last row represents unknown
    languages.
    """
    num_languages = len(spans.likelihoods)
    unrestricted, max_log_likelihood = spans.fit(
        np.ones((num_languages, len(spans.sizes)), bool)
    )
    ranks = np.full(unrestricted.shape, num_languages)
    ranks[:-1] = np.argsort(
        np.argsort(-unrestricted[:-1], axis=0, kind="stable"), axis=0
    )
    penalty = _LANGUAGE_PENALTY + 0.5 * np.log(spans.sizes)
    shares, log_likelihood = spans.fit(ranks == 0)
    for rank in range(1, num_languages - 1):
        active = max_log_likelihood - log_likelihood > penalty
        if not active.any():
            break
        new_shares, new_log_likelihood = spans.of(active).fit(
            ((shares > 0) | (ranks == rank))[:, active]
        )
        improved = new_log_likelihood - log_likelihood[active] > penalty[active]
        idx = np.flatnonzero(active)[improved]
        shares[:, idx], log_likelihood[idx] = (
            new_shares[:, improved],
            new_log_likelihood[improved],
        )
    # Smooth with one uniform pseudo-span to avoid overconfident scores on very short texts.
    smoothed = (unrestricted * spans.sizes + 1 / num_languages) / (spans.sizes + 1)
    return shares, spans.expected_shares(smoothed)


@dataclass(frozen=True)
class LanguageModel:
    """Language names in alphabetical order and their n-gram log odds against a uniform baseline."""

    languages: Sequence[str]
    log_odds: np.ndarray

    def _spans(self, texts: list[str]) -> _Spans:
        """Split each text evenly into spans of about ``_SPAN_CHARS`` characters and score them."""
        buckets, text_offsets = _hash_ngrams(texts)
        lengths = np.diff(text_offsets)
        sizes = np.maximum(lengths // _SPAN_CHARS, 1)
        span_offsets = lengths_to_offsets(sizes)
        text_idx = offsets_to_parent_indices(span_offsets)
        starts = (
            text_offsets[text_idx]
            + (np.arange(span_offsets[-1]) - span_offsets[text_idx])
            * lengths[text_idx]
            // sizes[text_idx]
        )
        span_log_odds = [
            np.add.reduceat(
                sum(row.take(order_buckets) for order_buckets in buckets), starts
            )
            for row in self.log_odds
        ]
        # Divide by the number of n-grams covering each character so that it counts only once.
        log_likelihoods = np.array([*span_log_odds, np.zeros(len(starts))]) / sum(
            _NGRAM_ORDERS
        )
        return _Spans(np.exp(log_likelihoods - log_likelihoods.max(axis=0)), sizes)

    def _describe(self, texts: list[str]) -> list:
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_indices and self.languages:
            shares, expected = _estimate_mixtures(
                self._spans([texts[i] for i in valid_indices])
            )
            for i, text_shares, scores in zip(
                valid_indices, shares.T, expected.T, strict=True
            ):
                selected = sorted(
                    np.flatnonzero(text_shares), key=lambda lang: -text_shares[lang]
                )
                mixture = [
                    (self.languages[lang], text_shares[lang]) for lang in selected
                ]
                results[i] = (mixture[0][0], min(scores[selected[0]], 1.0), mixture)
        return list(zip(*results, strict=True))

    def identify(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns and the languages detected in each row's full ``text``.

        ``languages`` lists the selected languages and their shares, by descending share and then
        name. ``lang_pred`` is the top language and ``score`` is its expected share of the text.
        A text that is null or has no letters gets ``und``, 0 and an empty list, as does every text
        if the model has no languages. Each input row produces one output row, including duplicate
        rows and null ids. No shuffle is required.
        """
        return map_texts(docs, self._describe, _RESULT_SCHEMA, keep)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts so that each task emits one row per language and bucket."""
    totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch in slice_batches(batches):
        texts_by_language = defaultdict(list)
        for language, text in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            for buckets in _hash_ngrams(texts)[0]:
                np.add.at(totals[language], buckets, 1)
    for language, counts in totals.items():
        seen = np.flatnonzero(counts).astype(np.int32)
        languages = np.full(len(seen), language, np.int32)
        yield pa.record_batch(
            {"language": languages, "bucket": seen, "count": counts[seen]}
        )


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed log odds, estimating unseen mass from n-grams seen once (Good-Turing)."""
    totals = counts.sum(axis=1, keepdims=True)
    unseen_mass = np.clip(
        (counts == 1).sum(axis=1, keepdims=True, dtype=np.float32) / totals,
        *_UNSEEN_MASS_BOUNDS,
    )
    return np.log((1 - unseen_mass) * counts / totals * _NUM_BUCKETS + unseen_mass)


def fit_languages(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a model on the full ``text`` of all rows with a ``lang`` and at least one letter.

    Duplicate rows are counted each time. The model takes 0.5 MB per language regardless of corpus
    size. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.filter(F.isnotnull("lang"))
    names = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(names) > max_languages:
        raise ValueError(f"The lang column holds more than {max_languages} values.")
    counts = np.zeros((len(names), _NUM_BUCKETS), np.float32)
    if names:
        language_idx = (F.array_position(F.lit(names), F.col("lang")) - 1).alias(
            "language"
        )
        totals = (
            labelled.filter(F.col("text").rlike(r"\p{L}"))
            .select(language_idx, sanitized_text())
            .mapInArrow(_count_ngrams, "language int, bucket int, count long")
            .groupBy("language", "bucket")
            .sum("count")
        )
        rows, buckets, sums = (column.to_numpy() for column in totals.toArrow().columns)
        counts[rows, buckets] = sums
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    return LanguageModel(
        [names[row] for row in nonzero_rows], _log_odds(counts[nonzero_rows])
    )
