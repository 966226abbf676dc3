"""Reassemble multiline CSV records, whose quoted fields contain line breaks.

A quoted field ends at the next quote that is not doubled, possibly many lines later, or at the end
of the file if there is none. Parsing a line therefore depends on the preceding lines, which is why
Spark's multiline reader uses one task per file. This module instead evaluates each line for both
initial states: at the start of a record and inside a quoted field. The resulting state transitions
are composed within each file split, and then across splits using one row per split.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.operators.frames import union_all
from salesmart.sources.csv_records import QUOTED_TEXT_PATTERN
from salesmart.storage.scratch import materialize

# Text after a closing quote makes the record malformed, but is still consumed up to the next comma.
_ANY_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_OPEN_FIELD_PATTERN = rf'(?:{_ANY_FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
# Matches a line that starts a record and ends inside a quoted field.
_OPENS_QUOTE_PATTERN = rf"\A{_OPEN_FIELD_PATTERN}"
# Matches a line that starts inside a quoted field and ends inside the same or a later one.
_CONTINUES_QUOTE_PATTERN = (
    rf'\A{QUOTED_TEXT_PATTERN}(?:\z|"[^,]*+,{_OPEN_FIELD_PATTERN})'
)

SPLIT_KEYS = ["file", "split_start"]


def ends_in_quoted_field(line: Column) -> Column:
    """Return whether a line ends inside a quoted field, assuming it starts a record."""
    return line.contains('"') & line.rlike(_OPENS_QUOTE_PATTERN)


def _split_window() -> WindowSpec:
    return Window.partitionBy(*SPLIT_KEYS).orderBy("line_no")


def _file_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy("split_start")


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose each row's quote state transition with all preceding ones in the window.

    ``if_outside`` and ``if_inside`` indicate whether a transition ends inside a quoted field, for
    each initial state. A transition either resets the state to a constant, preserves it or toggles
    it, so the cumulative state is that of the last reset, inverted once per subsequent toggle.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggle_count = F.count_if(F.expr("if_outside and not if_inside")).over(
        running_window
    )
    reset_state = F.expr("if(if_outside = if_inside, if_outside != flipped, null)")
    return (
        transitions.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn(
            "settled", F.last(reset_state, ignorenulls=True).over(running_window)
        )
        .withColumn("if_outside", F.expr("coalesce(settled, false) != flipped"))
        .withColumn("if_inside", F.expr("coalesce(settled, true) != flipped"))
    )


def _find_multiline_ranges(lines: DataFrame) -> DataFrame:
    """Return the line ranges, ``line_no`` to ``through``, that belong to multiline records.

    ``opened_at`` is the record's first line, if it is in the same split. The first line of each
    split is always evaluated, so that a field can span splits that contain no quotes.
    """
    line = F.col("line")
    transitions = lines.filter(line.contains('"') | F.col("starts_split")).select(
        *SPLIT_KEYS,
        "line_no",
        "split_end",
        F.col("opens").alias("if_outside"),
        line.rlike(_CONTINUES_QUOTE_PATTERN).alias("if_inside"),
    )
    line_states = materialize(_propagate_quote_state(transitions, _split_window()))
    split_transitions = line_states.groupBy(*SPLIT_KEYS).agg(
        *(F.max_by(name, "line_no").alias(name) for name in ("if_outside", "if_inside"))
    )
    initial_states = _propagate_quote_state(split_transitions, _file_window()).select(
        *SPLIT_KEYS,
        F.lag("if_outside", default=False).over(_file_window()).alias("enters_inside"),
        F.max_by("if_outside", "split_start")
        .over(Window.partitionBy("file"))
        .alias("left_open"),
    )
    ends_inside = F.expr("if(enters_inside, if_inside, if_outside)")
    range_end = F.coalesce(F.lead("line_no").over(_split_window()) - 1, "split_end")
    return (
        line_states.join(initial_states, SPLIT_KEYS)
        .withColumn(
            "inside",
            F.coalesce(F.lag(ends_inside).over(_split_window()), "enters_inside"),
        )
        .withColumn(
            "through", F.when(ends_inside, range_end).otherwise(F.col("line_no"))
        )
        .filter(F.col("inside") | ends_inside)
        .withColumn(
            "opened_at", F.expr("max(if(inside, null, line_no))").over(_split_window())
        )
        .select(*SPLIT_KEYS, "line_no", "through", "opened_at", "left_open")
    )


def _map_lines_to_records(lines: DataFrame) -> DataFrame:
    """Map each ``line_no`` of a multiline record to ``record_no``, the record's first line."""
    ranges = materialize(_find_multiline_ranges(lines))
    preceding_splits = _file_window().rowsBetween(Window.unboundedPreceding, -1)
    record_starts = (
        ranges.groupBy(*SPLIT_KEYS)
        .agg(F.max("opened_at").alias("opened_at"))
        .select(
            *SPLIT_KEYS,
            F.max("opened_at").over(preceding_splits).alias("opened_before"),
            F.max("opened_at").over(Window.partitionBy("file")).alias("opened_last"),
        )
    )
    return ranges.join(record_starts, SPLIT_KEYS).selectExpr(
        "nvl(opened_at, opened_before) as record_no",
        "left_open and nvl(opened_at, opened_before) = opened_last as unclosed",
        "explode(sequence(line_no, through)) as line_no",
    )


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each record into one row, keeping the first ``line_no``.

    A record with an unclosed quote may span most of a huge file, so it is kept as one fragment per
    split. Each later fragment is prefixed with an opening quote so that all of them are rejected.

    ``lines`` must include ``source_name``, ``ending``, ``opens`` from :func:`ends_in_quoted_field`,
    and the bounds of each split (identified by ``SPLIT_KEYS``): ``split_end`` is its last line
    number and ``starts_split`` flags its first line.
    """
    line_mapping = materialize(_map_lines_to_records(lines))
    parts = F.sort_array(
        F.collect_list(F.expr("struct(line_no, concat(line, ending) as text)"))
    )
    merged = (
        lines.join(line_mapping, "line_no")
        .groupBy(
            "source_name",
            "file",
            "record_no",
            F.expr("if(unclosed, split_start, null)"),
        )
        .agg(
            F.min("line_no").alias("line_no"),
            F.bool_or("is_own_header").alias("is_own_header"),
            F.array_join(parts["text"], "").alias("text"),
            F.length(F.max_by("ending", "line_no")).alias("surplus"),
        )
        .selectExpr(
            "source_name",
            "file",
            "line_no",
            "is_own_header",
            """if(line_no = record_no, '', '"') || left(text, length(text) - surplus) as line""",
        )
    )
    return union_all([lines.join(line_mapping, "line_no", "left_anti"), merged])
