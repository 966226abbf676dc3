"""Tests for language detection and shares, using synthetic languages with overlapping alphabets."""

import pytest

from salesmart.llm import jobs
from salesmart.llm.language import fit_languages
from salesmart.llm.tables import read_table
from tests.llm.corpora import (
    TextGenerator,
    documents,
    create_df,
    with_conflicting_columns,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"
ALPHABETS = {"aa": "aeiklmnt", "bb": "aeobdgrs", "cc": "eiuпрстk"}


@pytest.fixture
def speakers():
    return {lang: TextGenerator(1, letters) for lang, letters in ALPHABETS.items()}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (TextGenerator(2, letters).text(8000), lang)
        for lang, letters in ALPHABETS.items()
    ]
    invalid_rows = [(None, "dd"), ("12 34", "dd"), ("no label", None)]
    return fit_languages(
        with_conflicting_columns(
            create_df(spark, rows + invalid_rows, LABELLED_TEXT_SCHEMA)
        )
    )


def identify(spark, model, texts):
    return model.identify(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    ).collect()


def test_detects_languages_and_shares_in_mixed_text(spark, model, speakers):
    mixtures = [
        {"bb": 1.0},
        {"aa": 0.7, "cc": 0.3},
        {"cc": 0.5, "bb": 0.35, "aa": 0.15},
    ]
    texts = [
        " ".join(
            speakers[lang].text(int(600 * share)) for lang, share in mixture.items()
        )
        for mixture in mixtures
    ]

    for row, mixture in zip(identify(spark, model, texts), mixtures, strict=True):
        assert [entry.lang for entry in row.languages] == list(mixture)
        assert dict(row.languages) == pytest.approx(mixture, abs=0.03)
        assert row.score == pytest.approx(mixture[row.lang_pred], abs=0.03)


def test_single_foreign_word_does_not_add_a_language(spark, model, speakers):
    text = " ".join(
        [speakers["aa"].text(200), speakers["bb"].word(), speakers["aa"].text(200)]
    )

    assert identify(spark, model, [text])[0].languages == [("aa", 1.0)]


def test_long_text_is_not_truncated(spark, model, speakers):
    text = speakers["aa"].text(1000) * 100 + speakers["bb"].text(1000) * 200

    assert identify(spark, model, [text])[0].lang_pred == "bb"


def test_unknown_script_has_near_zero_confidence(spark, model):
    assert (
        identify(spark, model, [TextGenerator(1, "αβγδεικλμνος").text(50)])[0].score
        < 0.01
    )


def test_ties_break_alphabetically_and_split_the_score(spark):
    text = TextGenerator().text(100)
    tied_model = fit_languages(
        create_df(spark, [(text, "yy"), (text, "xx")], LABELLED_TEXT_SCHEMA)
    )

    assert identify(spark, tied_model, [text]) == [
        (0, "xx", pytest.approx(0.5), [("xx", 1.0)])
    ]


def test_prediction_is_independent_of_adjacent_rows(spark, model, speakers):
    text = speakers["aa"].text(9) + " " + speakers["bb"].text(7)
    other_texts = [speakers["cc"].text(num_words) for num_words in range(8)]

    rows = identify(
        spark,
        model,
        [sample for other_text in other_texts for sample in (text, other_text)],
    )

    assert len({(row.lang_pred, row.score) for row in rows[::2]}) == 1


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(
        spark, [(None, "12 + 3"), (1, None), (2, ""), (2, ""), (3, "🦜 \n")]
    )

    assert model.languages == list(ALPHABETS)
    assert model.identify(docs).collect() == [
        (doc_id, "und", 0.0, []) for doc_id in (None, 1, 2, 2, 3)
    ]
    assert model.identify(documents(spark, [])).collect() == []


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_languages(create_df(spark, [], LABELLED_TEXT_SCHEMA))

    assert identify(spark, empty_model, ["a"]) == [(0, "und", 0.0, [])]


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(
            create_df(spark, [("a", lang) for lang in "xyz"], LABELLED_TEXT_SCHEMA),
            max_languages=2,
        )


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    predictions = jobs.language_mixtures(spark, medium_dir)
    held_out_df = predictions.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    ).filter("held_out")

    row_count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))"
    ).first()

    assert 200 < row_count < 300
    assert accuracy >= 0.98
