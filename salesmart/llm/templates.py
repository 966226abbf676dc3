"""Convert texts to templates by masking numbers, units and names with typed placeholders.

"Alice walks 3.5 miles" and "Bob Smith walks twelve km" both become "NAME walks NUMBER UNIT". Names
are detected only by capitalization, which may differ between copies, and masking an arithmetic
expression leaves almost nothing to match. Each text therefore has three variants: unmasked, with
numbers and units masked, and with names masked as well.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from salesmart.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    to_list_array,
    lengths_to_offsets,
    window_hashes,
)
from salesmart.llm.words import Words, folding

WORD, NUMBER, UNIT, NAME = range(4)

# English number words, excluding "one", which is just as often a pronoun.
_NUMBER_WORDS = """
    zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion. Each may take a plural s.
_UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile
    milligram gram kilogram ounce pound lb ton tonne milliliter liter millilitre litre cup pint
    gallon second minute hour day week month year dollar cent euro degree
""".split()
_UNIT_SYMBOLS = "mm cm km ft mg kg oz ml mph kph usd eur yen percent".split()
_IRREGULAR_PLURALS = {"inches": "inch", "feet": "foot"}
# Common sentence-initial words, which are not treated as names when capitalized.
_SENTENCE_OPENERS = """
    a after all an and as at before but by calculate compute each every find for from given he her
    his how i if in is it its of on she so solve suppose that the their then there these they this
    to we what when where which while who why with you
""".split()


@cache
def _build_lexicon() -> tuple[HashIndex, np.ndarray, np.ndarray]:
    """Return a hash index of the lexicon words, their token kinds and singular-form hashes."""
    entries = {word: (WORD, word) for word in _SENTENCE_OPENERS}
    entries |= {word: (NUMBER, word) for word in _NUMBER_WORDS}
    entries |= {word: (UNIT, word) for word in _UNIT_NAMES + _UNIT_SYMBOLS}
    entries |= {f"{word}s": (UNIT, word) for word in _UNIT_NAMES}
    entries |= {plural: (UNIT, word) for plural, word in _IRREGULAR_PLURALS.items()}
    kinds, singulars = zip(*entries.values(), strict=True)
    word_index = HashIndex(Words(list(entries)).hashes())
    return word_index, np.uint8(kinds), Words(list(singulars)).hashes()


@dataclass(frozen=True)
class Template:
    """Token kinds, hashes of the original values, and per-text offsets for a batch of texts."""

    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` tokens, representing placeholders by their kind."""
        return window_hashes(
            np.where(self.kinds == WORD, self.values, self.kinds * GOLDEN_GAMMA), width
        )

    def slots(self, starts: np.ndarray, width: int) -> pa.ListArray:
        """Return the ``kind`` and ``value`` of each placeholder in the windows at ``starts``."""
        token_idx = starts[:, None] + np.arange(width)
        is_placeholder = self.kinds[token_idx] != WORD
        slot_idx = token_idx[is_placeholder]
        fields = [
            self.kinds[slot_idx].view(np.int8),
            self.values[slot_idx].view(np.int64),
        ]
        slots = pa.StructArray.from_arrays(fields, ["kind", "value"])
        return to_list_array(slots, lengths_to_offsets(is_placeholder.sum(axis=1)))


def _build_template(
    kinds: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> Template:
    """Build a template, merging adjacent placeholders of the same kind ("3.5", "Bob Smith")."""
    is_start = np.ones(len(kinds) + 1, bool)
    is_start[1:-1] = (kinds[1:] == WORD) | (kinds[1:] != kinds[:-1])
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    cumsums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    return Template(
        kinds[starts[:-1]], np.diff(cumsums[starts]), np.searchsorted(starts, offsets)
    )


def generate_template_variants(texts: list[str]) -> Iterator[Template]:
    """Yield three variants: unmasked, with numbers and units masked, and with names masked too."""
    words = Words(texts)
    values = words.hashes()
    first = words.starts
    last = words.ends - 1
    yield Template(np.full(len(values), WORD, np.uint8), values.copy(), words.bounds)

    kinds = (folding("N").take(words.codes[first]) != 0) * np.uint8(NUMBER)
    lexicon, lexicon_kinds, singular_hashes = _build_lexicon()
    word_idx, entry_idx = lexicon.find(values)
    kinds[word_idx], values[word_idx] = (
        lexicon_kinds[entry_idx],
        singular_hashes[entry_idx],
    )
    yield _build_template(kinds, values, words.bounds)

    is_name = (words.codes[first] != words.folded[first]) & (
        words.codes[last] == words.folded[last]
    )
    is_name[word_idx] = False
    yield _build_template(
        np.where(is_name, np.uint8(NAME), kinds), values, words.bounds
    )
