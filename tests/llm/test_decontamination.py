"""Tests for detecting benchmark contamination in documents. The questions are synthetic."""

import random
import re
from itertools import product

import pytest

from salesmart.llm import decontamination, jobs
from salesmart.llm.decontamination import drop_contaminated, find_contamination
from salesmart.llm.tables import read_table
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    create_df,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to school and {} rides {} {} to work. "
    "How much farther than {} does {} travel on a rainy morning?"
)
QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", 12, "miles", "Alice", "Bob"
)


def leaks(spark, texts, items=((7, QUESTION),)):
    matches = find_contamination(
        documents(spark, enumerate(texts)), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    return sorted(matches.collect())


def test_matching_ignores_case_and_punctuation(spark):
    generator = TextGenerator()
    variants = [
        QUESTION,
        QUESTION.upper(),
        QUESTION.lower(),
        QUESTION.replace(" ", " |\n"),
    ]
    texts = [
        f"{generator.text(30)} Said {variant} {generator.text(30)}"
        for variant in variants
    ]

    assert leaks(spark, [*texts, generator.text(99)]) == [
        (doc_id, 7, 1.0, False) for doc_id in range(4)
    ]


def test_detects_question_with_substituted_numbers_names_and_units(spark):
    texts = [
        QUESTION_TEMPLATE.format(
            "Alice", 5, "miles", "Bob", 40, "miles", "Alice", "Bob"
        ),
        QUESTION_TEMPLATE.format(
            "Mary Ann", "2.5", "km", "Émile", "twenty five", "km", "Mary Ann", "Émile"
        ),
        QUESTION_TEMPLATE.format(
            "Bob", 1, "yard", "Alice", "1,200", "yards", "Bob", "Alice"
        ),
    ]

    assert leaks(spark, texts) == [(doc_id, 7, 1.0, True) for doc_id in range(3)]


def test_inconsistent_slot_substitutions_do_not_match(spark):
    texts = [
        QUESTION_TEMPLATE.format("Carol", 5, "km", "Dan", 9, "km", "Erin", "Frank"),
        QUESTION_TEMPLATE.format("Carol", 5, "km", "Carol", 9, "km", "Carol", "Carol"),
        QUESTION_TEMPLATE.format("Carol", 5, "km", "Dan", 9, "hours", "Carol", "Dan"),
    ]

    assert leaks(spark, texts) == []


def test_partial_match_requires_13_tokens_and_tolerates_insertion(spark):
    words = TextGenerator().words(40)
    token_lists = [words[5:17], words[5:18], [*words[:20], "indeed", *words[20:]]]

    actual = leaks(spark, map(" ".join, token_lists), [(1, " ".join(words))])

    assert actual == [(1, 1, 13 / 40, False), (2, 1, 1.0, False)]


def test_short_items_match_only_in_full_and_arithmetic_only_verbatim(spark):
    items = [
        (1, "Why is the sky blue?"),
        (2, "Why not?"),
        (3, "What is 12 + 7 * 3 - 4?"),
    ]
    texts = [
        "Ask why is the sky blue, why not?",
        "why is the sky",
        "blue",
        "What is 12+7*3-4",
    ]

    actual = leaks(spark, [*texts, "What is 5 + 5?"], items)

    assert actual == [(0, 1, 1.0, False), (3, 3, 1.0, False)]


def test_detects_short_question_with_many_substituted_slots(spark):
    items = [(1, "Tom has 3 kg and Ann has 5 kg. How much together?")]

    actual = leaks(
        spark, ["Eve has 7 lbs and Max has 2 lbs. How much together?"], items
    )

    assert actual == [(0, 1, 1.0, True)]


@pytest.mark.parametrize("questions", [8, 9])
def test_shared_passage_matches_every_question_containing_it(spark, questions):
    generator = TextGenerator()
    passage = generator.text(30)
    items = [(i, f"{generator.text(i + 1)} {passage}") for i in range(questions)]

    actual = leaks(spark, [passage], items)

    assert actual == [(0, i, 30 / (31 + i), False) for i in range(questions)]


def test_documents_containing_shared_instruction_match_every_item(spark):
    generator = TextGenerator()
    instruction = " ".join(generator.words(15))
    items = [
        (i, " ".join([instruction, f"q{i}", *generator.words(14)])) for i in range(200)
    ]
    texts = [items[77][1], *(f"{instruction} d{i}" for i in range(100))]

    actual = leaks(spark, texts, items)

    pairs = product(range(len(texts)), range(len(items)))
    assert actual == [(*pair, 1.0 if pair == (0, 77) else 0.5, False) for pair in pairs]


def test_reports_all_template_variants_and_flags_only_exact_copies_as_verbatim(spark):
    def build_question(distance, name_a, name_b):
        return QUESTION_TEMPLATE.format(
            name_a, distance, "km", name_b, distance + 1, "km", name_a, name_b
        )

    items = [(i, build_question(i, "Alice", "Bob")) for i in range(30)]
    items += [(i, build_question(i, "Alice", "Alice")) for i in range(30, 60)]
    texts = [
        items[17][1],
        build_question(99, "Eve", "Max"),
        build_question(99, "Eve", "Eve"),
    ]
    texts.append(f"{items[3][1]} and {items[4][1]}")

    actual = leaks(spark, texts, items)

    pairs = sorted([*product([0, 1, 3], range(30)), *product([2], range(30, 60))])
    assert actual == [
        (*pair, 1.0, pair not in [(0, 17), (3, 3), (3, 4)]) for pair in pairs
    ]


def test_item_with_slot_conflict_is_excluded_without_affecting_its_group(spark):
    generator = TextGenerator()
    passage = (
        "{0} "
        + generator.text(6)
        + " {0} "
        + generator.text(6)
        + " {0} "
        + generator.text(3)
    )
    head = "{1} " + generator.text(2)
    tail = generator.text(2) + " {1}"
    templates = [f"{passage} {tail} q{i}" for i in range(5)]
    templates += [f"q{i} {head} {passage}" for i in range(5, 9)]
    items = [(i, template.format("Ann", "Ann")) for i, template in enumerate(templates)]
    texts = [f"{prefix} {passage} {tail}".format("Eve", "Max") for prefix in ("", head)]

    clean_docs = drop_contaminated(
        documents(spark, enumerate(texts)), create_df(spark, items, BENCHMARK_SCHEMA)
    )

    assert leaks(spark, texts, items) == [(0, i, 18 / 22, True) for i in range(5, 9)]
    assert [row.doc_id for row in clean_docs.collect()] == [1]


def test_grouped_matching_equals_pairwise_matching(spark, monkeypatch):
    generator, rng = TextGenerator(), random.Random(0)
    phrases = [" ".join(generator.words(length)) for length in (4, 6, 9, 11)]

    def build_text(num_phrases):
        fillers = ["Ann", "Tom", "3 kg", "5 km", *generator.words(2)]
        return " ".join(
            f"{rng.choice(phrases)} {rng.choice(fillers)}" for _ in range(num_phrases)
        )

    items = [(i, build_text(rng.randint(2, 4))) for i in range(80)]
    texts = [build_text(rng.randint(1, 3)) for _ in range(200)]
    grouped_matches = leaks(spark, texts, items)
    monkeypatch.setattr(decontamination, "STOCK_ITEMS", len(items))
    pairwise_matches = leaks(spark, texts, items)

    contaminated_ids = {row.doc_id for row in pairwise_matches}
    assert {row.doc_id for row in grouped_matches} == contaminated_ids and 0 < len(
        contaminated_ids
    ) < len(texts)
    assert grouped_matches == pairwise_matches


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    long_text = "so it goes " * 200_000 + QUESTION
    clean_rows = [(None, "clean"), (1, None), (2, ""), (5, "clean"), (5, "clean")]
    rows = [*clean_rows, (None, QUESTION), (3, QUESTION), (3, QUESTION), (4, long_text)]
    docs = with_conflicting_columns(documents(spark, rows))
    items = [(9, QUESTION), (8, QUESTION), (8, QUESTION), (None, None), (1, "")]
    benchmark = with_conflicting_columns(create_df(spark, items, BENCHMARK_SCHEMA))

    actual = find_contamination(docs, benchmark).orderBy("doc_id").collect()

    assert [row[:2] for row in actual] == [(None, 8), (3, 8), (4, 8)]
    assert drop_contaminated(docs, benchmark).collect() == docs.take(len(clean_rows))


def test_empty_inputs_produce_no_matches(spark):
    assert leaks(spark, []) == leaks(spark, [QUESTION], items=[]) == []


def test_job_matches_reference_13_gram_search(spark, large_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.casefold())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    items = read_table(spark, large_dir, "benchmark").collect()
    item_id_by_ngram = {
        ngram: item.item_id for item in items for ngram in extract_ngrams(item.text)
    }
    texts = collect_by_doc_id(read_table(spark, large_dir, "documents"), "text")
    expected = {
        (doc_id, item_id_by_ngram[ngram])
        for doc_id, text in texts.items()
        for ngram in item_id_by_ngram.keys() & extract_ngrams(text)
    }

    actual = {row[:2] for row in jobs.benchmark_leaks(spark, large_dir).collect()}

    assert expected and actual == expected
