"""Tests for PII span detection against reference regular expressions.

All addresses and numbers here are synthetic or are published test numbers.
"""

import hashlib
import random
import re

import pytest

from salesmart.llm import jobs
from salesmart.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from salesmart.llm.tables import read_table
from tests.llm.corpora import collect_by_doc_id, documents, with_conflicting_columns


def is_luhn_valid(digits):
    digit_sums = (
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    return sum(digit_sums) % 10 == 0


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span(), match[0])
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_spans(spark, texts, **options):
    spans_by_doc_id = collect_by_doc_id(
        find_personal_data(documents(spark, enumerate(texts)), **options), "spans"
    )
    return [spans_by_doc_id[doc_id] for doc_id in range(len(texts))]


def test_core_recognizers_match_reference_regexes_on_random_text(spark):
    rng = random.Random(0)
    fragments = "a.b @ x.org _ . 1 25 256 007 0.0 1.2.3.4 +1 (555) - 4111111111111111 4242 🦜 é".split()
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=40)) for _ in range(1500)
    ]

    actual = [
        [span[:4] for span in spans]
        for spans in collect_spans(spark, texts, recognizers=CORE_RECOGNIZERS)
    ]

    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_DETECTORS)


def test_extended_recognizers_validate_checksums_and_context(spark):
    cases = {
        "Send it to GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "Send it to DE89370400440532013000.": ["iban"],
        "Send it to GB83 WEST 1234 5698 7654 32 today": [],
        "My Amex is 3782 822463 10005": ["short_card"],
        "My Amex is 3782 822463 10006": [],
        "It weighs 378282246310005 grams": [],
        "SSN 078-05-1120": ["ssn"],
        "SSN 666-05-1120": [],
        "Part 078-05-1120": [],
        "Call (202) 555-0143": ["local_phone"],
        "Call +1 (202) 555-0143": ["phone"],
        "Row 202 555 0143": [],
        "Login from 2001:db8::8a2e:7334": ["ipv6"],
        "Login at 12:30:45": [],
    }

    actual = [
        [span.kind for span in spans] for spans in collect_spans(spark, list(cases))
    ]

    assert dict(zip(cases, actual, strict=True)) == cases


def test_context_words_raise_or_lower_score(spark):
    card_number = "4111 1111 1111 1111"
    texts = [
        f"{card_number} is my card",
        f"See {card_number}",
        f"Order {card_number}",
        f"card{' ' * 50}{card_number}",
    ]

    assert [spans[0].score for spans in collect_spans(spark, texts)] == [
        1.0,
        0.8,
        0.6,
        0.8,
    ]
    assert list(map(len, collect_spans(spark, texts, min_score=0.7))) == [1, 1, 0, 1]


def test_handles_long_repetitive_text_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
    ]

    *long_text_spans, email_spans = collect_spans(
        spark, [*texts, "é a@b.org " * 30_000]
    )

    assert [[span.end for span in spans] for spans in long_text_spans] == [
        [],
        [],
        [],
        [200_003],
    ]
    assert [span.start for span in email_spans] == list(range(2, 300_000, 10))


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [(None, "a@b.org"), (1, None), (2, ""), (3, "a@b.org"), (3, "a@b.org")]
    docs = with_conflicting_columns(documents(spark, rows))

    actual = find_personal_data(docs).collect()

    assert [row[:-1] for row in actual] == docs.collect()
    assert [len(row.spans) for row in actual] == [1, 0, 0, 1, 1]
    assert find_personal_data(documents(spark, [])).collect() == []


@pytest.fixture(scope="module")
def job_result(spark, medium_dir):
    return jobs.personal_data_spans(spark, medium_dir)


def test_job_counts_and_hashes_core_spans(spark, medium_dir, job_result):
    texts = collect_by_doc_id(read_table(spark, medium_dir, "documents"), "text")

    for row in job_result.collect():
        spans = plain_spans(texts.pop(row.doc_id))
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
    assert not texts


def test_job_scans_each_text_once_without_python_udfs_or_shuffles(job_result):
    plan = job_result._jdf.queryExecution().sparkPlan().toString()

    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("RLIKE(text") == 1
