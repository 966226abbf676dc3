"""Tests comparing encoding, decoding and token counts with SentencePiece and `tokenizers`."""

import hashlib
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from salesmart.llm import jobs
from salesmart.llm.piece_encoding import (
    BacktrackingEncoder,
    decode_ids,
    encode_texts,
    round_trip,
)
from salesmart.llm.tables import resolve_model_path, read_table
from salesmart.llm.token_counts import ViterbiCounter, count_tokens
from salesmart.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    create_df,
    with_conflicting_columns,
)

# Appending this protobuf field to a model sets its type to unigram without changing other fields.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces  ",
    "a" + " " * 37 + "b",
    "\n\ttabs\r\nand lines\n",
    "▁marks▁ in the text▁▁",
    "<s> </s> <unk> <0x41>",
    "nul\x00 and � and ​",
    "日本語のテキスト、中文文本。한국어",
    "🦜🧬 𝔘𝔫𝔦𝔠𝔬𝔡𝔢 é",
    "=" * 101 + "-" * 67,
    "a" * 5001,
    "thethethe " * 300_000,
]


@pytest.fixture(scope="module")
def model():
    return Path(resolve_model_path()).read_bytes()


@pytest.fixture(scope="module")
def merging(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def unigram_count(merging):
    """Return a `tokenizers` reference counter. Byte and control tokens score too low to match."""
    ids = range(merging.get_piece_size())
    scored_pieces = [
        (merging.id_to_piece(piece_id), merging.get_score(piece_id) or -1e9)
        for piece_id in ids
    ]
    unigram = Unigram(scored_pieces, unk_id=0, byte_fallback=True)
    return lambda text: len(unigram.tokenize(merging.normalize(text)))


@pytest.fixture(scope="module")
def vocabulary(model):
    return Vocabulary(model)


@pytest.fixture(scope="module")
def glued_pieces(vocabulary):
    """Generate texts from pieces and small alphabets, where greedy matching fails and scores tie."""
    rng = random.Random(0)
    pieces = [piece.replace("▁", " ") for piece in vocabulary.ids]
    alphabets = [pieces, pieces[:500], "ab ", "el ", "=-*", " \n", "ini", "é🦜 s", "0."]
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, 40)))
        for alphabet in alphabets
        for _ in range(400)
    ]


def test_backtracking_encoder_matches_sentencepiece_bpe(
    vocabulary, merging, glued_pieces
):
    encoded = BacktrackingEncoder(vocabulary).encode(glued_pieces)

    assert encoded.to_pylist() == merging.encode(glued_pieces)


def test_viterbi_counts_match_unigram_model(vocabulary, unigram_count, glued_pieces):
    counts = ViterbiCounter(vocabulary).count(glued_pieces)

    assert counts.tolist() == list(map(unigram_count, glued_pieces))


def test_viterbi_matches_sentencepiece_when_float32_is_exact(model, glued_pieces):
    patched_model = (
        model.replace(struct.pack("<f", -1e9), struct.pack("<f", -32_000))
        + UNIGRAM_MODEL_TYPE_BYTES
    )
    texts = glued_pieces + EDGE_CASE_TEXTS

    counts = ViterbiCounter(Vocabulary(patched_model)).count(texts)

    expected = SentencePieceProcessor(model_proto=patched_model).encode(texts)
    assert counts.tolist() == list(map(len, expected))


def test_viterbi_breaks_ties_by_longest_last_piece(model):
    tied_vocab = Vocabulary(model)
    tied_vocab.scores = dict.fromkeys(tied_vocab.scores, -100.0) | {
        "▁": -1.0,
        "t": -1.0,
        "he": -2.0,
    }
    tied_vocab.scores |= {"▁th": -3.0, "e": -1.0}

    assert ViterbiCounter(tied_vocab).count(["the"]).tolist() == [3]


def test_edge_case_tokenization_matches_reference_libraries(
    spark, merging, unigram_count
):
    docs = with_conflicting_columns(documents(spark, enumerate(EDGE_CASE_TEXTS)))

    encoded_rows = sorted(round_trip(docs, resolve_model_path()).collect())
    count_rows = sorted(count_tokens(docs, resolve_model_path()).collect())

    assert [row.token_ids for row in encoded_rows] == merging.encode(EDGE_CASE_TEXTS)
    assert [row.decoded for row in encoded_rows] == [
        merging.decode(row.token_ids) for row in encoded_rows
    ]
    assert [row.n_tokens for row in count_rows] == list(
        map(unigram_count, EDGE_CASE_TEXTS)
    )


def test_preserves_null_and_duplicate_rows(spark):
    docs = documents(spark, [(None, "a"), (1, None), (2, "a"), (2, "a")])

    assert encode_texts(docs, resolve_model_path()).collect() == [
        (None, [264]),
        (1, []),
        *[(2, [264])] * 2,
    ]
    assert count_tokens(docs, resolve_model_path()).collect() == [
        (None, 1),
        (1, 0),
        (2, 1),
        (2, 1),
    ]


def test_output_column_replaces_passthrough_column_with_same_name(spark):
    docs = create_df(spark, [("a", "old")], "text string, n_tokens string")

    assert count_tokens(docs, resolve_model_path(), keep=docs.columns).collect() == [
        ("a", 1)
    ]


@pytest.mark.parametrize("operator", [encode_texts, round_trip, count_tokens])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, []), resolve_model_path()).collect() == []


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, merging):
    rng = random.Random(1)
    byte_and_piece_ids = [
        [rng.randrange(3, 400) for _ in range(12)] for _ in range(200)
    ]
    id_lists = [[], [1, 264, 2], [0, 264], [35, 264], [28705], *byte_and_piece_ids]
    token_ids_df = create_df(
        spark, [(ids,) for ids in [*id_lists, None, [None]]], "token_ids array<int>"
    )

    decoded = [
        row.decoded for row in decode_ids(token_ids_df, resolve_model_path()).collect()
    ]

    assert decoded == [*map(merging.decode, id_lists), "", ""]


def test_jobs_return_hashes_and_token_counts_for_every_document(
    spark, small_dir, merging, unigram_count
):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = collect_by_doc_id(read_table(spark, small_dir, "documents"), "text")
    expected = [
        (
            doc_id,
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(merging.decode(ids)),
        )
        for doc_id, ids in zip(texts, merging.encode(list(texts.values())), strict=True)
    ]

    assert sorted(jobs.piece_round_trip(spark, small_dir).collect()) == sorted(expected)
    assert collect_by_doc_id(
        jobs.unigram_token_counts(spark, small_dir), "n_tokens"
    ) == {doc_id: unigram_count(text) for doc_id, text in texts.items()}
