"""Detect personal data (PII) in text using regex patterns, validators and context-word scoring.

Detection is a single column expression, so it needs no shuffle and runs no Python on the executors.
The patterns avoid recursion and excessive backtracking, so the cost is linear in the text length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.expressions import let, running_sums

_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.3, 0.2
# Context words that suggest a number or address is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "dummy|example|invoice|isbn|order|sample|serial|sku|test|tracking|version"
)
_CARD_WORDS = "amex|card|carte|credit|debit|karte|mastercard|payment|tarjeta|visa"
_PHONE_WORDS = "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"
_HOST_WORDS = "address|client|host|ip|ipv6|login|server"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def to_addend(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    addends = F.transform(F.split(F.reverse(digits), ""), to_addend)
    return F.aggregate(addends, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(16, 19) & _passes_luhn(
        _extract_digits(value)
    )


def _is_iban(value: Column) -> Column:
    """Validate an IBAN: with the first four characters moved to the end, it must be 1 mod 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    ``pattern`` is applied only to texts that contain ``marker``, or a digit if ``marker`` is None.
    Matches that fail the ``confirms`` validator are dropped and not rescanned for shorter matches.
    ``score`` is the base score, raised by a nearby ``context`` word and lowered by a nearby
    negative context word.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirms: Callable[[Column], Column] = F.isnotnull
    marker: str | None = None


# These base scores are high enough to meet the default threshold regardless of context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "contact|correo|courriel|e-mail|email|mail|write",
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        _HOST_WORDS,
        lambda value: value.rlike(
            r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
        ),
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9]){15,}+", 0.8, _CARD_WORDS, _is_card),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_WORDS,
        lambda value: F.length(_extract_digits(value)).between(8, 15),
        marker="+",
    ),
)
# Recognizers with a base score below the threshold need a nearby context word to report a match.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        0.8,
        "account|bank|compte|cuenta|iban|konto|transfer",
        _is_iban,
    ),
    Recognizer(
        "short_card",
        r"[3-6](?<![\w+].)(?<![0-9][ -].)(?:[ -]?[0-9]){12,14}+(?![ -]?[0-9]|\w)",
        0.4,
        _CARD_WORDS,
        lambda value: _passes_luhn(_extract_digits(value)),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        "social security|ssn|taxpayer",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(.-])(?<![0-9] )"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        0.4,
        _HOST_WORDS,
        lambda value: value.rlike(r"^(?:(?:\w+:){7}\w+|\w+(?::\w+)*::\w+(?::\w+)*)$"),
        marker=":",
    ),
)


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context_chars = F.lit(_CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(before, context_chars), F.left(after, context_chars)
    )

    def has_word(words: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    delta = (
        has_word(recognizer.context) * _SUPPORT
        - has_word(_NEGATIVE_CONTEXT_WORDS) * _DOUBT
    )
    return F.round(F.least(delta + recognizer.score, F.lit(1.0)), 2)


def _build_valid_spans(recognizer: Recognizer, matches: Column, gaps: Column) -> Column:
    """Build spans for the valid matches, deriving offsets from cumulative gap and match lengths."""

    def build_span(end: Column, i: Column) -> Column:
        span = F.struct(
            F.lit(recognizer.kind).alias("kind"),
            (end - F.length(matches[i])).alias("start"),
            end.alias("end"),
            matches[i].alias("value"),
            _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
        )
        return F.when(recognizer.confirms(matches[i]), span)

    lengths = F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
    return F.array_compact(F.transform(running_sums(lengths), build_span))


def _find_spans(recognizer: Recognizer, text: Column, has_digit: Column) -> Column:
    def to_spans(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        spans = let(
            gaps, lambda bound_gaps: _build_valid_spans(recognizer, matches, bound_gaps)
        )
        return F.when(F.size(matches) > 0, spans)

    may_match = (
        has_digit if recognizer.marker is None else text.contains(recognizer.marker)
    )
    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.coalesce(F.when(may_match, let(matches, to_spans)), F.array())


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column with the personal data in ``text`` that scores at least ``min_score``.

    Each span has a ``kind``, zero-based code point offsets ``start`` and ``end`` (exclusive), a
    ``value`` and a ``score``. Spans are ordered by position in ``recognizers``, then by start.
    Spans of the same kind never overlap, but spans of different kinds may. Null and empty texts
    have no spans. All rows and columns are preserved, but an existing ``spans`` is replaced.
    """

    def find_all_spans(has_digit: Column) -> Column:
        spans = (
            _find_spans(recognizer, F.col("text"), has_digit)
            for recognizer in recognizers
        )
        return F.filter(F.concat(*spans), lambda span: span["score"] >= min_score)

    return docs.withColumn("spans", let(F.col("text").rlike("[0-9]"), find_all_spans))
