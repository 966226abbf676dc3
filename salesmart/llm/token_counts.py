"""Count tokens under a unigram model using Viterbi search, without materializing the tokens.

Each position stores only the best path score and the number of pieces on that path. The rules match
the unigram tokenizers in SentencePiece and the tokenizers library: ties go to the path with the
longest last piece, and an out-of-vocabulary character scores 10 below the minimum piece score.
Scores are accumulated in double precision, as in the tokenizers library. SentencePiece uses single
precision, so rounding may lead it to choose a different segmentation.
"""

from collections.abc import Iterable, Sequence
from functools import lru_cache
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.arrays import lengths_to_offsets
from salesmart.llm.batches import map_texts
from salesmart.llm.vocabulary import SegmentCache, Vocabulary

_UNKNOWN_PENALTY = 10.0


class ViterbiCounter:
    """Counts the pieces in the highest-scoring segmentation of each text."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        scores = vocabulary.scores
        self._matches = vocabulary.automaton(
            (len(piece), scores[piece], 1) for piece in scores
        )
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._memory = SegmentCache(self._count_segment, pa.int64())
        if not vocabulary.byte_ids:
            raise ValueError(
                "The model needs byte fallback, so that every text can be counted."
            )

    def _steps(self, segment: str) -> Iterable[tuple[int, tuple[int, float, int]]]:
        """Return the lattice edges as ``(last_idx, (length, score, num_tokens))``.

        Edges are ordered by last index, then longest first.
        """
        matches = self._matches.iter(segment)
        if self._characters.issuperset(segment):
            return matches
        fallback_edges = [
            (position, (1, self._unknown_score, len(char.encode())))
            for position, char in enumerate(segment)
            if char not in self._characters
        ]
        return sorted([*matches, *fallback_edges], key=lambda edge: edge[0])

    def _count_segment(self, segment: str) -> int:
        best_scores = [0.0] + [-inf] * len(segment)
        counts = [0] * len(best_scores)
        for last_idx, (length, score, num_tokens) in self._steps(segment):
            end = last_idx + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                best_scores[end], counts[end] = (
                    path_score,
                    counts[end - length] + num_tokens,
                )
        return counts[-1]

    def count(self, texts: list[str]) -> np.ndarray:
        segments = self._vocabulary.segments(texts)
        counts = self._memory.results(segments.distinct).to_numpy()
        return np.diff(lengths_to_offsets(counts[segments.order])[segments.bounds])


@lru_cache(maxsize=1)
def _load_counter(model: bytes) -> ViterbiCounter:
    return ViterbiCounter(Vocabulary(model))


def count_tokens(
    docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``n_tokens`` for each full ``text`` (0 if null or empty).

    The SentencePiece model's pieces and scores are treated as a unigram vocabulary, regardless of
    how it was trained. An unknown character counts as one token per byte. Each input row produces
    one output row, including duplicates and null IDs. No shuffle is required.
    """
    model = Path(model_path).read_bytes()
    return map_texts(
        docs, lambda texts: [_load_counter(model).count(texts)], "n_tokens long", keep
    )
