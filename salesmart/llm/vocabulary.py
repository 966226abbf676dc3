"""SentencePiece vocabulary, and text splitting at boundaries that do not affect tokenisation."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from salesmart.llm.arrays import lengths_to_offsets

SPACE_MARK = "▁"
# Maximum number of segments cached per worker.
MAX_CACHE_ENTRIES = 1 << 18


class Segments(NamedTuple):
    """Dictionary-encoded segments: a text is ``distinct[i]`` for ``i`` in its slice of ``order``."""

    distinct: pa.Array
    order: np.ndarray
    bounds: np.ndarray


class SegmentCache:
    """An LRU cache of per-segment results, stored in Arrow to use a tenth of a dict's memory."""

    def __init__(self, compute: Callable[[str], object], result_type: pa.DataType):
        self._compute, self._type = compute, result_type
        self._rows = self._computed(pa.array([], pa.large_string()))

    def _computed(self, segments: pa.Array) -> pa.Table:
        results = pa.array(map(self._compute, segments.to_pylist()), self._type)
        return pa.table({"segment": segments, "result": results})

    def results(self, segments: pa.Array) -> pa.Array:
        """Return the result for each of the distinct ``segments``, computing only cache misses."""
        is_hit = pc.is_in(self._rows["segment"], segments)
        hits = self._rows.filter(is_hit)
        misses = segments.filter(pc.invert(pc.is_in(segments, hits["segment"])))
        recent = pa.concat_tables([hits, self._computed(misses)])
        older = self._rows.filter(pc.invert(is_hit))
        self._rows = pa.concat_tables([recent, older])[
            :MAX_CACHE_ENTRIES
        ].combine_chunks()
        return (
            recent["result"]
            .combine_chunks()
            .take(pc.index_in(segments, recent["segment"]))
        )


class Vocabulary:
    """The non-special pieces of a SentencePiece model, with their ids and scores.

    The SentencePiece library is used only to load the model and normalise text, not to tokenise.
    User-defined symbols get no special treatment.
    """

    def __init__(self, model: bytes):
        self.model = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self.ids = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        self.scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        self.byte_ids = {
            int(processor.id_to_piece(piece_id)[1:-1], 16): piece_id
            for piece_id in filter(processor.is_byte, piece_ids)
        }
        self._may_cut = self._cuts_by_byte_pair()

    def _cuts_by_byte_pair(self) -> np.ndarray:
        """Build a lookup table marking byte pairs at character boundaries that no piece spans."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for left, right in {pair for piece in self.ids for pair in pairwise(piece)}:
            can_split[left.encode()[-1], right.encode()[0]] = False
        return can_split.ravel()

    def automaton(self, payloads: Iterator[object]) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton that maps pieces to ``payloads``, given in id order."""
        automaton = ahocorasick.Automaton()
        for piece, payload in zip(self.ids, payloads, strict=True):
            automaton.add_word(piece, payload)
        automaton.make_automaton()
        return automaton

    def segments(self, texts: list[str]) -> Segments:
        """Normalise texts and split them at every boundary that no piece can span.

        The segments are mostly words, so they repeat, and each can be tokenised independently.
        """
        normalised = [self.model.normalize(text).encode() for text in texts]
        text_offsets = lengths_to_offsets(list(map(len, normalised)))
        content = np.frombuffer(b"".join(normalised), np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            (content[:-1].astype(np.uint16) << 8) | content[1:]
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        encoded = pa.LargeStringArray.from_buffers(
            len(segment_offsets) - 1,
            pa.py_buffer(segment_offsets),
            pa.py_buffer(content),
        ).dictionary_encode()
        bounds = np.searchsorted(segment_offsets, text_offsets)
        return Segments(encoded.dictionary, encoded.indices.to_numpy(), bounds)
