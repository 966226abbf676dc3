"""Weighted shingling, ProbMinHash signatures, and probability Jaccard similarity.

Two signatures match at each position with probability equal to this similarity (Ertl, 2020). If no
shingle repeats within a text, it reduces to the standard Jaccard similarity.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from salesmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_parent_indices,
    find_run_starts,
    window_hashes,
)
from salesmart.llm.words import Words

_SHINGLE_BITS = 48
_DRAWS_PER_BATCH = 1 << 15
_HALF_WORD_BITS = np.uint64(32)


class Shingles(NamedTuple):
    """The distinct shingle hashes of one text in ascending order, with their weights."""

    hashes: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ShingleSets:
    """Shingles for a batch of texts, stored as flat arrays with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, index: int) -> Shingles:
        span = slice(self.bounds[index], self.bounds[index + 1])
        return Shingles(self.hashes[span], self.weights[span])

    def take(self, indices: np.ndarray) -> "ShingleSets":
        sizes = np.diff(self.bounds)[indices]
        offsets = lengths_to_offsets(sizes)
        flat_idx = np.arange(offsets[-1]) + np.repeat(
            self.bounds[indices] - offsets[:-1], sizes
        )
        return ShingleSets(self.hashes[flat_idx], self.weights[flat_idx], offsets)


def build_shingle_sets(texts: list[str], width: int) -> ShingleSets:
    """Build ``width``-word shingles, weighted by 1 + ln(count), for up to 65,536 texts.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = Words(texts)
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    hashes = window_hashes(
        np.insert(words.hashes(), words.bounds[1:].repeat(padding), 0), width
    )
    text_ids = offsets_to_parent_indices(
        lengths_to_offsets(word_counts + padding)
    ).view(np.uint64)
    start_ids = text_ids[: len(hashes)]
    end_ids = text_ids[width - 1 :]
    keys = np.sort(
        (start_ids << _SHINGLE_BITS | hashes >> 64 - _SHINGLE_BITS)[
            start_ids == end_ids
        ]
    )
    run_starts = find_run_starts(keys)
    weights = 1 + np.log(np.diff(run_starts, append=len(keys)))
    keys = keys[run_starts]
    offsets = np.searchsorted(
        keys >> _SHINGLE_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
    )
    return ShingleSets(keys & (1 << _SHINGLE_BITS) - 1, weights, offsets)


def compute_signatures(sets: ShingleSets, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` bins for each text.

    Each shingle is a Poisson process with its weight as the rate and its hash as the seed. Arrivals
    are assigned to random bins, and each bin stores 16 bits of the earliest shingle's hash. A
    shingle is dropped once its arrival time passes the largest per-bin minimum for its text, since
    it can no longer update any bin.
    """
    min_times = np.full((len(sets.bounds) - 1, size), np.inf)
    signatures = np.zeros(min_times.size, np.uint16)
    hashes = sets.hashes
    weights = sets.weights
    text_ids = offsets_to_parent_indices(sets.bounds)
    last_times, step = np.zeros(len(hashes)), 0
    while len(hashes):
        num_steps = max(min(step, _DRAWS_PER_BATCH // len(hashes)), 1)
        draws = mix64(
            hashes
            + GOLDEN_GAMMA * np.arange(step, step + num_steps, dtype=np.uint64)[:, None]
        )
        wait_times = -np.log(((draws >> _HALF_WORD_BITS) + 0.5) / 2**32) / weights
        times = last_times + (
            wait_times.cumsum(axis=0) if num_steps > 1 else wait_times
        )
        bins = (draws << _HALF_WORD_BITS >> _HALF_WORD_BITS) * np.uint64(
            size
        ) >> _HALF_WORD_BITS
        flat_idx = (text_ids * size + bins.view(np.int64)).ravel()
        np.minimum.at(min_times.ravel(), flat_idx, times.ravel())
        min_idx = np.flatnonzero(min_times.take(flat_idx) == times.ravel())
        signatures[flat_idx[min_idx]] = hashes[min_idx % len(hashes)].astype(np.uint16)
        active_idx = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_ids])
        hashes = hashes[active_idx]
        weights = weights[active_idx]
        text_ids = text_ids[active_idx]
        last_times = times[-1, active_idx]
        step = step + num_steps
    return signatures.reshape(min_times.shape)


def similarity(left: Shingles, right: Shingles) -> float:
    """Compute the exact probability Jaccard similarity of two weighted shingle sets.

    This is the sum, over common shingles i, of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]).
    In descending order of x / y, the maximum is the first term up to i and the second after it.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.hashes, right.hashes, True, return_indices=True
    )
    order = np.argsort(right.weights[right_idx] / left.weights[left_idx])
    x = left.weights[left_idx[order]]
    y = right.weights[right_idx[order]]
    prefix_sums = left.weights.sum() - x.sum() + x.cumsum()
    suffix_sums = right.weights.sum() - y.cumsum()
    return float(np.sum(1 / (prefix_sums / x + suffix_sums / y)))


def similarity_bound(left_overlap, right_overlap):
    """Return an upper bound on similarity, given each text's fraction of weight in common shingles.

    Accepts positive scalars, arrays or columns. The bound is exact when all weights are equal.
    """
    return 1 / (1 / left_overlap + 1 / right_overlap - 1)


def similarity_bounds(query: Shingles, targets: ShingleSets) -> np.ndarray:
    """Compute :func:`similarity_bound` between ``query`` and each target from their overlap."""
    idx = np.searchsorted(query.hashes, targets.hashes).clip(max=len(query.hashes) - 1)
    common = query.hashes[idx] == targets.hashes
    query_common, target_common, target_totals = (
        np.add.reduceat(weights, targets.bounds[:-1])
        for weights in (
            query.weights[idx] * common,
            targets.weights * common,
            targets.weights,
        )
    )
    with np.errstate(divide="ignore"):
        return similarity_bound(
            query_common / query.weights.sum(), target_common / target_totals
        )
