"""Tests for the suffix array and line deduplication against brute-force Python implementations."""

import os
import random
from collections import Counter
from itertools import accumulate, count, takewhile

import pytest

from salesmart.llm import jobs, suffix_array
from salesmart.llm.line_dedup import delete_repeated_runs, find_repeated_runs
from salesmart.llm.tables import read_table
from salesmart.storage.scratch import Scratch
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    documents,
    with_task_failures,
    create_df,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side


def brute_force_line_dedup(texts, min_lines, min_chars, min_copies=10):
    """Return texts by ID, removing later occurrences of each long or frequent run of lines."""
    run_counts = Counter()
    for text in texts.values():
        nonblank_lines = [line.strip() for line in text.split("\n") if line.strip()]
        for size in range(1, min_lines):
            run_counts.update(
                tuple(nonblank_lines[i : i + size])
                for i in range(len(nonblank_lines) - size + 1)
            )
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        deleted_indices = set()
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(lines[i].strip() for i in nonblank_indices[start:end])
                is_long = len(run) >= min_lines or sum(map(len, run)) >= min_chars
                if run in seen and (is_long or run_counts[run] >= min_copies):
                    deleted_indices.update(
                        range(nonblank_indices[start], nonblank_indices[end - 1] + 1)
                    )
                seen.add(run)
        results[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in deleted_indices
        )
    return results


def test_ranks_and_lcp_match_naive_suffix_sort(spark):
    rng = random.Random(0)
    sequences = ["a" * 13, "ab" * 6, *["abaabab"] * 3]
    sequences += ["".join(rng.choices("aaabbc ", k=14)) for _ in range(30)]
    char_by_position = {
        (doc, pos): c
        for doc, text in enumerate(sequences)
        for pos, c in enumerate(text)
        if c != " "
    }
    counts = Counter(char_by_position.values())
    symbols = dict(
        zip("abc", accumulate((counts[c] for c in "ab"), initial=0), strict=True)
    )
    rows = [(doc, pos, symbols[c]) for (doc, pos), c in char_by_position.items()]
    suffixes = sorted(
        (
            "".join(
                takewhile(bool, (char_by_position.get((doc, i)) for i in count(pos)))
            ),
            doc,
            pos,
        )
        for doc, pos in char_by_position
    )
    texts = ["", *(text for text, _, _ in suffixes)]
    expected = [
        (
            texts.index(text) - 1,
            doc,
            pos,
            len(os.path.commonprefix([text, previous_text])),
        )
        for (text, doc, pos), previous_text in zip(suffixes, texts, strict=False)
    ]

    with Scratch(spark) as scratch:
        symbols_df = create_df(spark, rows, "doc int, at int, symbol long")
        ranked_df = suffix_array.rank_suffixes(symbols_df, scratch)
        actual = suffix_array.with_common_prefixes(ranked_df, scratch)[
            "rank", "doc", "at", "lcp"
        ]
        assert sorted(actual.collect()) == expected


@pytest.mark.parametrize(
    "min_copies", [10, 60, 10_000], ids=["all", "some", "none frequent"]
)
def test_dedup_matches_brute_force_on_random_lines(spark, min_copies):
    rng = random.Random(1)
    lines = [
        *"abcdefghijkl",
        " a\r",
        "",
        "  ",
        "medium",
        "middle",
        "a rather long line",
    ]
    texts = {
        doc_id: "\n".join(rng.choices([*lines, f"own {doc_id}"], k=rng.randint(1, 14)))
        for doc_id in rng.sample(range(1000), 150)
    }

    actual = delete_repeated_runs(
        with_task_failures(documents(spark, texts.items())), 3, 12, min_copies
    )

    assert collect_by_doc_id(actual, "text") == brute_force_line_dedup(
        texts, 3, 12, min_copies
    )


def test_short_lines_are_deduplicated_only_when_frequent(spark):
    frequent = [(doc_id, f"own {doc_id}\nShare this page") for doc_id in range(10)]
    rare = [(doc_id, f"own {doc_id}\nThank you") for doc_id in range(10, 19)]

    actual = delete_repeated_runs(documents(spark, [*frequent, *rare, rare[0]]))

    deduplicated = [(doc_id, f"own {doc_id}", 1) for doc_id in range(1, 10)]
    unchanged = [(*row, 0) for row in (frequent[0], *rare, rare[0])]
    assert sorted(actual.collect()) == sorted(deduplicated + unchanged)


def test_reports_maximal_runs_with_first_occurrence(spark):
    rows = [(5, "x\na\nb\nc\nd\ny"), (2, "a\nb\nc\nd\nz"), (9, "w\n\nv\na\nb\n\nc\nd")]

    runs = find_repeated_runs(documents(spark, [*rows, (7, "a\nq\nc")]))

    assert sorted(runs.collect()) == [(5, 1, 4, 3, 2), (9, 2, 4, 3, 2)]


@pytest.mark.parametrize(
    ("min_copies", "kept", "removed"),
    [(10, "{\n}", 30_003), (100_000, "{\n{\n}\n}", 30_001)],
)
def test_long_duplicates_with_two_distinct_lines_avoid_pairwise_comparison(
    spark, min_copies, kept, removed
):
    lines = [*"{{}}{", *random.Random(2).choices("{}", k=30_000)]
    docs = documents(spark, [(doc_id, "\n".join(lines)) for doc_id in (1, 2)])

    actual = delete_repeated_runs(docs, min_copies=min_copies)

    assert actual.collect() == [(1, kept, removed), (2, "", 30_005)]


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    long_line = "word " * 300_000
    unique_text = "\n".join(map(str, range(50_000)))
    rows = [
        (None, "a\nb"),
        (1, None),
        (2, ""),
        (3, "c\nd"),
        (3, "c\nd"),
        (4, "a\nb"),
        (5, long_line),
    ]
    docs = documents(
        spark, [*rows, (6, f"e\n{long_line}"), (7, f"{unique_text}\nc\nd")]
    )

    actual = delete_repeated_runs(with_conflicting_columns(docs)).collect()

    assert [row[:2] for row in actual] == [
        *rows[:5],
        (4, ""),
        (5, long_line),
        (6, "e"),
        (7, unique_text),
    ]
    assert [row.lines_removed for row in actual] == [0, 0, 0, 0, 0, 2, 0, 1, 2]
    assert {row[name] for row in actual for name in CONFLICTING_COLUMNS} == {"mine"}


@pytest.mark.parametrize("rows", [[], [(1, "nothing\nrepeats")]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert delete_repeated_runs(documents(spark, rows)).collect() == [
        (*row, 0) for row in rows
    ]


def test_job_matches_brute_force_dedup(spark, small_dir):
    texts = collect_by_doc_id(read_table(spark, small_dir, "documents"), "text")

    actual = collect_by_doc_id(jobs.line_run_dedup(spark, small_dir), "text")

    assert actual == brute_force_line_dedup(texts, 2, 50) != texts
