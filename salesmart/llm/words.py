"""Vectorised word tokenisation of text batches, producing offsets and hashes."""

import sys
import unicodedata
from functools import cache

import numpy as np

from salesmart.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64

# No letter or digit lies beyond the first four planes of Unicode.
_CODE_POINT_LIMIT = 0x40000
# Kana and Han ideographs, which are written without spaces; each counts as a word.
_CJK_RANGES = ((0x3040, 0xA000), (0x20000, 0x40000))
_BLOCK_BITS = 16
_BLOCK_SIZE = 1 << _BLOCK_BITS


@cache
def folding(categories: str) -> np.ndarray:
    """Build a case-folding table; code points outside the Unicode ``categories`` map to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[:_CODE_POINT_LIMIT] = [
        ord(char.casefold()[0]) if unicodedata.category(char)[0] in categories else 0
        for char in map(chr, range(_CODE_POINT_LIMIT))
    ]
    return table


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one code point array, space-separated and padded, with their offsets.

    The sharp s is expanded to "ss" to match its uppercase spelling.
    """
    expanded = [text.replace("ß", "ss") for text in texts]
    joined = " ".join(["", *expanded, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), lengths_to_offsets(
        [len(text) + 1 for text in expanded]
    )


@cache
def _hash_powers(step: int) -> np.ndarray:
    """Return one block of powers of the hash base, with exponents 0, ``step``, ``2 * step``, etc."""
    factors = np.full(_BLOCK_SIZE, pow(int(GOLDEN_GAMMA), step, 1 << 64), np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Compute polynomial prefix hashes. A substring's hash is a shifted difference of two."""
    sums = values.astype(np.uint64)
    for block_idx, start in enumerate(range(0, len(sums), _BLOCK_SIZE)):
        block = sums[start : start + _BLOCK_SIZE]
        block *= _hash_powers(1)[: len(block)]
        block *= _hash_powers(_BLOCK_SIZE)[block_idx]
    return np.cumsum(sums, out=sums)


class Words:
    """The runs of letters, marks and digits in a batch of texts, ignoring case and punctuation.

    Word ``i`` is ``codes[starts[i]:ends[i]]``, and ``bounds`` holds each text's word offsets.
    """

    def __init__(self, texts: list[str]):
        self.codes, text_offsets = to_code_points(texts)
        self.folded = folding("LMN").take(self.codes)
        is_word_char = self.folded != 0
        is_joinable = is_word_char
        if self.codes.max() >= _CJK_RANGES[0][0]:
            for low, high in _CJK_RANGES:
                is_joinable = is_joinable & ((self.codes < low) | (self.codes >= high))
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        self.starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self._prefix_sums = _prefix_sums(self.folded)
        blocks = self.starts >> _BLOCK_BITS
        offsets = self.starts & (_BLOCK_SIZE - 1)
        self._shifts = _hash_powers(-_BLOCK_SIZE).take(blocks) * _hash_powers(-1).take(
            offsets
        )

    def hashes(
        self, indices: np.ndarray | slice = slice(None), length: int = 0
    ) -> np.ndarray:
        """Return 64-bit hashes of words, or the ``length``-character prefixes of long enough ones."""
        starts = self.starts[indices]
        ends = starts + length if length else self.ends[indices]
        sums = self._prefix_sums.take(ends - 1) - self._prefix_sums.take(starts - 1)
        return mix64(sums * self._shifts[indices])
