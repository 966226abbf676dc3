"""End-to-end tests for the corpus pipeline stages."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from salesmart.llm.tables import resolve_model_path
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    TextGenerator,
    create_df,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

TEXT_GENERATOR = TextGenerator()
ITEM, FOOTER, ARTICLE, NOTE = (
    TEXT_GENERATOR.text(num_words) for num_words in (20, 15, 200, 30)
)
TEXTS = {
    1: f"{ARTICLE}\n{FOOTER}",
    2: f"{NOTE}\n{FOOTER}",
    3: f"{ARTICLE}\n{FOOTER}",
    4: TEXT_GENERATOR.edited(ARTICLE, 2),
    5: f"{TEXT_GENERATOR.text(40)} {ITEM}",
    6: "12 34",
    7: None,
    8: "",
    None: TEXT_GENERATOR.text(25),
}


def land(spark, data_dir, rows) -> str:
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = create_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_is_applied_to_previous_stage_output(spark, tmp_path):
    rows = [
        (doc_id, text, doc_id and "xx", None, len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    data_dir = land(spark, tmp_path, [*rows, rows[1]])
    reference_tokenizer = SentencePieceProcessor(model_file=resolve_model_path())

    result = corpus_pipeline.run(spark, data_dir).orderBy("doc_id").collect()

    expected = [(None, TEXTS[None]), (1, TEXTS[1]), (2, NOTE)]
    assert [(row.doc_id, row.text) for row in result] == expected
    for row in result:
        assert (row.lang, row.source, row.n_chars) == ("xx", None, len(row.text))
        assert (row.token_ids, row.n_tokens) == (
            reference_tokenizer.encode(row.text),
            len(row.token_ids),
        )
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}


def test_stages_preserve_columns_on_empty_input(spark, tmp_path):
    data_dir = land(spark, tmp_path, [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    *cleaned, encoded = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )

    assert all(result.dtypes == docs.dtypes and result.isEmpty() for result in cleaned)
    assert encoded.isEmpty() and set(encoded.columns) == {
        *docs.columns,
        "token_ids",
        "n_tokens",
    }
