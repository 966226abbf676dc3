"""Tests for each pipeline stage in isolation, using rows that upstream stages would filter out."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    TextGenerator,
    create_df,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

_TEXT_GENERATOR = TextGenerator()
COPIED, REPEATED, NAMELESS, ITEM = (_TEXT_GENERATOR.text(60) for _ in range(4))
# The source column labels the edge case that each row covers.
ROWS = [
    (1, None, "xx", "null text", None),
    (2, "", "xx", "empty", 0),
    (3, COPIED, "xx", "first", len(COPIED)),
    (4, COPIED, None, "copy", None),
    *[(5, REPEATED, "xx", "repeated", len(REPEATED))] * 2,
    (6, f"{_TEXT_GENERATOR.text(60_000)} {ITEM}", "xx", "long", 1),
    (None, NAMELESS, None, None, None),
]
EXPECTED_DROPS_BY_STAGE = {
    "language_id": ["null text", "empty"],
    "line_dedup": ["copy"],
    "near_dedup": ["empty", "copy", "repeated"],
    "decontamination": ["long"],
    "tokenization": [],
}


@pytest.mark.parametrize("name", EXPECTED_DROPS_BY_STAGE)
def test_stage_drops_expected_rows_and_preserves_the_rest(spark, tmp_path, name):
    benchmark = create_df(spark, [(1, ITEM), (None, None)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = with_conflicting_columns(create_df(spark, ROWS, DOCUMENT_SCHEMA))

    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))

    output_rows = result_df.collect()
    text_by_source = {row[3]: row[1] or "" for row in ROWS}
    expected = Counter(row[3] for row in ROWS) - Counter(EXPECTED_DROPS_BY_STAGE[name])
    assert Counter(row.source for row in output_rows) == expected
    assert all((row.text or "") == text_by_source[row.source] for row in output_rows)
    assert {row[column] for row in output_rows for column in CONFLICTING_COLUMNS} == {
        "mine"
    }
    if name == "tokenization":
        assert all(bool(row.n_tokens) == bool(row.text) for row in output_rows)
    else:
        assert result_df.dtypes == docs.dtypes
