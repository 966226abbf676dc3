"""Deduplicate repeated runs of lines using a suffix array, keeping the first occurrence.

Each distinct line gets an id, and each document becomes a sequence of ids. A line that occurs only
once cannot be part of a repeat, so it is excluded and terminates the preceding suffixes. In the
suffix array of the remaining lines, copies of a run are adjacent and their longest common prefix
(LCP) is the whole run.

Short lines can repeat by chance, so an infrequent run must be long to count as a duplicate. A
frequent line is treated as boilerplate regardless of length.

Lines are split on line feeds and trimmed before comparison. Blank lines are skipped. Occurrences
are ordered by ``doc_id``, nulls first, and then by position in the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.documents import select_keyed_text, pack_rows, join_on_doc
from salesmart.llm.expressions import let
from salesmart.llm.suffix_array import (
    sequence_window,
    lcp_intervals,
    rank_suffixes,
    with_common_prefixes,
)
from salesmart.operators.joins import lookup
from salesmart.operators.ordered import running_totals
from salesmart.storage.scratch import Scratch, materialize

_WHITESPACE_CHARS = " \t\r"


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE_CHARS))


def _assign_line_ids(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the position, length (``chars``) and id (``symbol``) of each repeated line.

    Lines are identified by a 128-bit hash to avoid shuffling their text.
    """
    non_blank_lines = F.array_remove(F.transform(F.split("text", "\n"), _trim_line), "")
    lines = scratch.keep(
        select_keyed_text(docs)
        .select("doc", F.posexplode_outer(non_blank_lines).alias("at", "line"))
        .filter(F.isnotnull("at"))
        .selectExpr(
            "doc",
            "at",
            "xxhash64(line) as high",
            "xxhash64(1, line) as low",
            "len(line) as chars",
        )
    )
    repeated = scratch.keep(lines.groupBy("high", "low").count().filter("count > 1"))
    ids = running_totals(repeated, ["count"], ["high", "low"])
    with_ids = lookup(
        lines, ids.selectExpr("high", "low", "count_before as symbol"), "high", "low"
    )
    return with_ids.select("doc", "at", "chars", "symbol").distinct()


def _find_duplicate_suffixes(
    docs: DataFrame, min_lines: int, min_chars: int, min_copies: int, scratch: Scratch
) -> DataFrame:
    """Return the suffixes that start with a long or frequent run that also occurs earlier."""
    suffixes = with_common_prefixes(
        rank_suffixes(_assign_line_ids(docs, scratch), scratch), scratch
    )
    suffixes = suffixes.withColumn("so_far", F.sum("chars").over(sequence_window()))

    def build_search(depth: int) -> Column:
        num_chars = F.lead("so_far", depth - 1).over(sequence_window()) - F.expr(
            "so_far - chars"
        )
        is_long = (num_chars >= min_chars) | (depth >= min_lines)
        required_copies = F.when(is_long, 2).otherwise(min_copies)
        return F.struct(F.lit(depth).alias("depth"), required_copies.alias("needed"))

    # Always search two-line runs: they determine whether blank lines in between are also removed.
    searches = F.array(*map(build_search, range(1, max(min_lines, 2) + 1)))
    candidates = (
        suffixes.withColumn("searches", searches)
        .select("*", F.inline("searches"))
        .filter("depth <= length")
        .select("doc", "at", "rank", "lcp", "depth", "needed")
    )
    return lcp_intervals(scratch.keep(candidates), scratch).filter(
        "struct(doc, at) != first"
    )


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 50, min_copies: int = 10
) -> DataFrame:
    """Find duplicates of earlier runs of at least ``min_lines`` lines or ``min_chars`` characters.

    A shorter run qualifies if it occurs at least ``min_copies`` times in the corpus, including the
    first occurrence. With ``min_copies=2``, every repeated line qualifies.

    Each row has the ``doc_id``, the ``start`` index among its non-blank lines, the number of
    ``lines`` shared by all ``copies``, and the ``first_doc_id`` that contains them. Runs nested
    within another run in the result are omitted.
    """
    with Scratch(docs.sparkSession) as scratch:
        duplicates = _find_duplicate_suffixes(
            docs, min_lines, min_chars, min_copies, scratch
        )
        doc_window = Window.partitionBy("doc").orderBy("at", F.desc("shared"))
        preceding = doc_window.rowsBetween(Window.unboundedPreceding, -1)
        with_max_end = duplicates.withColumn(
            "reached", F.expr("max(at + shared)").over(preceding)
        )
        return materialize(
            with_max_end.filter("reached is null or reached < at + shared").selectExpr(
                "doc.id as doc_id",
                "at as start",
                "shared as lines",
                "copies",
                "first.doc.id as first_doc_id",
            )
        )


def _merge_overlapping_runs(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping runs and return a sorted ``runs`` array for each document."""
    preceding = sequence_window().rowsBetween(Window.unboundedPreceding, -1)
    starts_new_run = F.col("at") >= F.expr("max(at + shared)").over(preceding)
    return (
        duplicates.withColumn("apart", starts_new_run)
        .withColumn("run", F.count_if("apart").over(sequence_window()))
        .groupBy("doc", "run")
        .agg(F.expr("struct(min(at) as start, max(at + shared) as end) as lines"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("lines")).alias("runs"))
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    """Remove ``runs`` from ``text``, including any blank lines inside them."""

    def get_retained_indices(non_blank: Column, num_lines: Column) -> Column:
        starts = F.array_prepend(
            F.transform(runs, lambda run: non_blank[run["end"] - 1] + 1), 0
        )
        ends = F.array_append(
            F.transform(runs, lambda run: non_blank[run["start"]]), num_lines
        )
        ranges = F.zip_with(
            starts, ends, lambda a, b: F.when(a < b, F.sequence(a, b - 1))
        )
        return F.flatten(F.array_compact(ranges))

    def get_retained_lines(lines: Column) -> Column:
        line_indices = F.transform(
            lines, lambda line, i: F.when(_trim_line(line) != "", i)
        )
        non_blank = F.array_compact(line_indices)
        retained = let(
            non_blank, lambda indices: get_retained_indices(indices, F.size(lines))
        )
        return F.transform(retained, lambda i: lines[i])

    return F.array_join(let(F.split(text, "\n"), get_retained_lines), "\n")


def delete_repeated_runs(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 50, min_copies: int = 10
) -> DataFrame:
    """Remove the lines found by :func:`find_repeated_runs` from ``text`` and add ``lines_removed``.

    The first occurrence of every line is always kept. No rows are dropped, though a text may become
    empty, and null text stays null. Rows with the same id and text are treated as one document and
    get the same result. Other columns are unchanged, but an existing ``lines_removed`` is replaced.
    """
    with Scratch(docs.sparkSession) as scratch:
        duplicates = _find_duplicate_suffixes(
            docs, min_lines, min_chars, min_copies, scratch
        )
        deletions = materialize(_merge_overlapping_runs(duplicates))
    total_runs = deletions.agg(F.sum(F.size("runs"))).first()[0] or 0
    text, runs = F.col("row.text"), F.col("runs")
    lines_removed = F.aggregate(
        runs, F.lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )
    updated_row = (
        F.col("row")
        .withField(
            "text", F.when(runs.isNull(), text).otherwise(_remove_runs(text, runs))
        )
        .withField("lines_removed", F.coalesce(lines_removed, F.lit(0)))
    )
    joined = join_on_doc(pack_rows(docs), deletions, "left", total_runs)
    return joined.select(updated_row.alias("row")).select("row.*")
