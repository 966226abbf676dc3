"""Executor-side near-duplicate detection: signatures, pair verification and per-tile edges."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa

from salesmart.llm.arrays import offsets_to_parent_indices
from salesmart.llm.batches import slice_batches
from salesmart.llm.probminhash import (
    ShingleSets,
    build_shingle_sets,
    compute_signatures,
    similarity,
    similarity_bounds,
)

BYTES_PER_MINHASH = 2
_ROUNDING_TOLERANCE = 1e-9
# Similarity is underestimated by this many standard errors for about 1 in 100,000 pairs.
_STANDARD_ERRORS = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_size) ** bands. With the
    defaults, this false negative rate is 1 in 20,000 at the threshold and below 1e-9 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5

    @property
    def least(self) -> float:
        """The threshold minus a rounding tolerance, so pairs exactly at the threshold match."""
        return self.threshold - _ROUNDING_TOLERANCE

    def _sets(self, texts: pa.Array) -> ShingleSets:
        return build_shingle_sets(texts.to_pylist(), self.shingle_words)

    def sign(self, texts: list[str]) -> list:
        """Compute the signature of each text, or null if it has no words."""
        sets = build_shingle_sets(texts, self.shingle_words)
        size = self.bands * self.band_size
        rows = zip(compute_signatures(sets, size), np.diff(sets.bounds), strict=True)
        return [
            [
                signature.tobytes() if num_shingles else None
                for signature, num_shingles in rows
            ]
        ]

    def list_shingles(self, texts: list[str]) -> tuple[np.ndarray, list]:
        sets = build_shingle_sets(texts, self.shingle_words)
        return offsets_to_parent_indices(sets.bounds), [
            sets.hashes.view(np.int64),
            sets.weights,
        ]

    def verify(
        self, pair_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the document pairs whose exact similarity meets the threshold.

        Each input row holds two documents followed by their two texts.
        """
        for batch in slice_batches(pair_batches, texts=2):
            left, right = map(self._sets, batch.columns[2:])
            is_similar = [
                similarity(left[i], right[i]) >= self.least for i in range(len(batch))
            ]
            yield batch.select([0, 1]).filter(is_similar)

    def _banded(self, tile: pa.Table) -> np.ndarray:
        minhashes = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint16)
        return minhashes.reshape(-1, self.bands, self.band_size)

    def _candidates(
        self, query: np.ndarray, targets: np.ndarray, band: int
    ) -> np.ndarray:
        """Return a mask of the target signatures that are candidate matches for ``query``.

        A candidate first collides with it in ``band`` and has a high enough estimated similarity.
        """
        matches = targets == query
        std_error = sqrt(self.threshold * (1 - self.threshold) / query.size)
        meets_cutoff = (
            matches.mean(axis=(1, 2)) >= self.least - _STANDARD_ERRORS * std_error
        )
        return meets_cutoff & (matches.all(axis=2).argmax(axis=1) == band)

    def link_classes(self, queries: pa.Table, targets: pa.Table) -> pa.Table:
        """Return a minimal set of edges connecting the components with similar texts in a tile."""
        edges = []
        if queries.num_rows and targets.num_rows:
            edges = list(self._spanning_links(queries, targets))
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table(
            {"one": queries["root"].take(src), "other": targets["root"].take(dst)}
        )

    def _spanning_links(
        self, queries: pa.Table, targets: pa.Table
    ) -> Iterator[tuple[int, int]]:
        band = queries["band"][0].as_py()
        query_sets = self._sets(queries["text"])
        target_sets = self._sets(targets["text"])
        target_signatures = self._banded(targets)
        labels = np.concatenate(
            [queries["label"].to_numpy(), targets["label"].to_numpy()]
        )
        target_labels = labels[queries.num_rows :]
        for query_idx, signature in enumerate(self._banded(queries)):
            unlinked = np.flatnonzero(target_labels != labels[query_idx])
            candidates = unlinked[
                self._candidates(signature, target_signatures[unlinked], band)
            ]
            upper_bounds = similarity_bounds(
                query_sets[query_idx], target_sets.take(candidates)
            )
            for target_idx in candidates[upper_bounds >= self.least]:
                if (
                    target_labels[target_idx] != labels[query_idx]
                    and similarity(query_sets[query_idx], target_sets[target_idx])
                    >= self.least
                ):
                    labels[labels == target_labels[target_idx]] = labels[query_idx]
                    yield query_idx, target_idx
