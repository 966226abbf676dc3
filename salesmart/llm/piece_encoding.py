"""Exact encoding and decoding for SentencePiece BPE models.

BPE produces the unique sequence of pieces in which every adjacent pair is compatible, meaning that
re-encoding the pair on its own yields the same two pieces. The encoder searches for that sequence
left to right. It tries the longest piece first, backtracks on failure, and never revisits a failed
position. The model must use byte fallback for out-of-vocabulary characters.

Each input row produces one output row, including duplicates. Only the columns in ``keep`` are
passed through, nulls included, and output columns overwrite those with the same name. No shuffle
is required.
"""

from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import to_list_array, lengths_to_offsets
from salesmart.llm.batches import map_texts, prepare_workers
from salesmart.llm.vocabulary import (
    MAX_CACHE_ENTRIES,
    SPACE_MARK,
    SegmentCache,
    Vocabulary,
)

# Each invalid UTF-8 byte decodes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class _Memo(dict):
    """A dict that computes and caches values for missing keys."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable[[str], object]):
        self._compute = compute

    def __missing__(self, key: str) -> object:
        return self.setdefault(key, self._compute(key))


class BacktrackingEncoder:
    """Encodes texts to the same token IDs as score-ordered BPE merging."""

    def __init__(self, vocabulary: Vocabulary):
        if not vocabulary.byte_ids:
            raise ValueError(
                "The model needs byte fallback, so that every text can be encoded."
            )
        self._vocabulary = vocabulary
        pieces = vocabulary.ids
        self._matches = vocabulary.automaton(
            (len(piece) - 1, piece) for piece in pieces
        )
        self._shorter = {piece: self._longest_proper_prefix(piece) for piece in pieces}
        self._compatible = _Memo(
            lambda left: _Memo(partial(self._survive_merging, left))
        )
        self._memory = SegmentCache(self._encode_segment, pa.list_(pa.int32()))

    def _longest_proper_prefix(self, piece: str) -> str:
        prefix = piece[:-1]
        while len(prefix) > 1 and prefix not in self._vocabulary.ids:
            prefix = prefix[:-1]
        return prefix

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding ``left + right`` yields the same two pieces.

        The highest-scoring merge is applied first, with ties going to the leftmost. ``left`` is
        empty when ``right`` is the first piece.
        """
        get_score = self._vocabulary.scores.get
        parts = list(left + right)
        while len(parts) > 1:
            merge_scores = [
                get_score(first + second, -inf) for first, second in pairwise(parts)
            ]
            best_score = max(merge_scores)
            if best_score == -inf:
                break
            idx = merge_scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts == ([left, right] if left else [right])

    def _split(self, segment: str) -> list[str]:
        longest_matches = [*segment, ""]
        for last_idx, (offset, piece) in self._matches.iter(segment):
            longest_matches[last_idx - offset] = piece
        failed_bitset = bytearray(len(segment) // 8 + 1)
        stack = [""]
        position = 0
        piece = longest_matches[0]
        while position < len(segment):
            end = position + len(piece)
            if not piece:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = stack.pop()
                position -= len(piece)
            elif (
                failed_bitset[end >> 3] >> (end & 7) & 1
                or not self._compatible[stack[-1]][piece]
            ):
                piece = self._shorter.get(piece, "")
            else:
                stack.append(piece)
                position, piece = end, longest_matches[end]
        return stack[1:]

    def _encode_segment(self, segment: str) -> list[int]:
        piece_ids = self._vocabulary.ids
        byte_ids = self._vocabulary.byte_ids
        ids = []
        for piece in self._split(segment):
            if piece in piece_ids:
                ids.append(piece_ids[piece])
            else:
                ids.extend(byte_ids[byte] for byte in piece.encode())
        return ids

    def encode(self, texts: list[str]) -> pa.ListArray:
        if sum(map(len, self._compatible.values())) > 2 * MAX_CACHE_ENTRIES:
            self._compatible.clear()
        segments = self._vocabulary.segments(texts)
        encoded = self._memory.results(segments.distinct).take(segments.order)
        return to_list_array(
            encoded.values, encoded.offsets.to_numpy()[segments.bounds]
        )


class Decoder:
    """Decodes token IDs to text."""

    def __init__(self, vocabulary: Vocabulary):
        model = vocabulary.model
        surfaces = [b""] * model.get_piece_size()
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for byte, id_ in vocabulary.byte_ids.items():
            surfaces[id_] = bytes([byte])
        for piece, id_ in vocabulary.ids.items():
            surfaces[id_] = piece.replace(SPACE_MARK, " ").encode()
        self._surfaces = pa.array(surfaces, pa.binary())
        self._silent = {id_ for id_, surface in enumerate(surfaces) if not surface}
        adds_space = model.normalize("a").startswith(SPACE_MARK)
        self._opening = {
            id_
            for piece, id_ in vocabulary.ids.items()
            if adds_space and piece[0] == SPACE_MARK
        }

    def _text(self, ids: np.ndarray, content: bytes) -> str:
        """Strip the prefix space added during encoding and decode the bytes as UTF-8."""
        if next((id_ for id_ in ids if id_ not in self._silent), None) in self._opening:
            content = content[1:]
        try:
            return content.decode()
        except UnicodeDecodeError:
            return content.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        contents = pc.binary_join(
            to_list_array(self._surfaces.take(ids), offsets), b""
        ).to_pylist()
        return [
            self._text(ids[start:end], content)
            for (start, end), content in zip(pairwise(offsets), contents, strict=True)
        ]


@lru_cache(maxsize=1)
def _load_codec(model: bytes) -> tuple[BacktrackingEncoder, Decoder]:
    vocabulary = Vocabulary(model)
    return BacktrackingEncoder(vocabulary), Decoder(vocabulary)


def encode_texts(
    docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each full ``text`` as ``token_ids``, without BOS or EOS tokens.

    Null or empty text produces no tokens.
    """
    model = Path(model_path).read_bytes()

    def encode_batch(texts: list[str]) -> list:
        encoder, _ = _load_codec(model)
        return [encoder.encode(texts)]

    return map_texts(docs, encode_batch, "token_ids array<int>", keep)


def decode_ids(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Nulls and control tokens produce no text."""
    prepare_workers(df.sparkSession)
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        _, decoder = _load_codec(model)
        return pa.array(decoder.decode(id_lists), pa.string())

    return df.withColumn("decoded", decode(F.array_compact("token_ids")))


def round_trip(
    docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode each text in a single pass, returning ``token_ids`` and ``decoded``."""
    model = Path(model_path).read_bytes()

    def round_trip_batch(texts: list[str]) -> list:
        encoder, decoder = _load_codec(model)
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)]

    return map_texts(
        docs, round_trip_batch, "token_ids array<int>, decoded string", keep
    )
