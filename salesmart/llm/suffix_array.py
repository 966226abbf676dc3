"""Distributed suffix array and longest common prefix (LCP) construction.

Each row holds one ``symbol`` at index ``at`` of sequence ``doc``. Indexes may have gaps, and a
suffix ends at a gap or at the end of its sequence. No task holds more than one sequence, a block of
ranks or a range of the array, regardless of how often a symbol or an entire sequence repeats.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.operators.frames import union_all
from salesmart.operators.joins import lookup
from salesmart.operators.ordered import running_totals, sum_before, with_previous
from salesmart.storage.scratch import Scratch

_END_OF_SEQUENCE = -1


def sequence_window() -> WindowSpec:
    return Window.partitionBy("doc").orderBy("at")


def _rank_by_first_symbol(symbols_df: DataFrame) -> DataFrame:
    """Rank suffixes by first symbol, adding their ``length`` and preceding symbol (``before``)."""
    window = sequence_window()
    is_contiguous = F.lag("at").over(window) == F.col("at") - 1
    run_id = F.col("at") - F.row_number().over(window)
    runs_df = symbols_df.select(
        "*",
        run_id.alias("run"),
        F.when(is_contiguous, F.lag("symbol").over(window)).alias("before"),
    )
    length = F.max("at").over(Window.partitionBy("doc", "run")) - F.col("at") + 1
    suffixes_df = runs_df.withColumn("length", length).drop("run")
    return suffixes_df.selectExpr(
        "*", "symbol as rank", "1 as parted_at", "false as settled"
    )


def _with_second_half_rank(suffixes_df: DataFrame, depth: int) -> DataFrame:
    """Add ``second``, the rank of the suffix ``depth`` symbols ahead, to unsettled suffixes."""
    lead_rank = F.lead("rank", depth).over(sequence_window())
    second_rank = F.when(F.col("length") > depth, lead_rank).otherwise(_END_OF_SEQUENCE)
    unsettled = ~F.col("settled")
    is_active = F.bool_or(unsettled).over(Window.partitionBy("doc"))
    return suffixes_df.withColumns(
        {"second": F.when(unsettled, second_rank), "in_use": is_active}
    )


def _refine_ranks(suffixes_df: DataFrame, depth: int, block_bits: int) -> DataFrame:
    """Rank suffixes by their first ``depth`` symbols, given the ranks of both halves.

    A rank is the number of smaller suffixes, so each group can be split independently. A suffix is
    settled once it is the only one in its group or has been fully compared. Smaller suffixes are
    counted within blocks of second-half ranks and then across blocks, so no task processes an
    entire group. ``parted_at`` is the depth at which a group diverged from the preceding group.
    """
    groups_df = (
        suffixes_df.filter(F.isnotnull("second"))
        .groupBy("rank", "second")
        .agg(F.count("*").alias("members"))
        .withColumn("block", F.coalesce(F.shiftright("second", block_bits), F.lit(0)))
    )
    block_offset = sum_before("members", Window.partitionBy("rank").orderBy("block"))
    blocks_df = groups_df.groupBy("rank", "block").agg(
        F.sum("members").alias("members")
    )
    offset_in_block = sum_before(
        "members", Window.partitionBy("rank", "block").orderBy("second")
    )
    offsets_df = (
        groups_df.withColumn("in_block", offset_in_block)
        .join(
            blocks_df.select("rank", "block", block_offset.alias("earlier")),
            ["rank", "block"],
        )
        .selectExpr("rank", "second", "members", "earlier + in_block as smaller")
    )
    updated_cols = {
        "rank": F.col("rank") + F.coalesce("smaller", F.lit(0)),
        "parted_at": F.when(F.col("smaller") > 0, depth).otherwise(F.col("parted_at")),
        "settled": F.col("settled")
        | (F.col("members") == 1)
        | (F.col("length") < depth),
    }
    joined_df = lookup(suffixes_df, offsets_df, "rank", "second", how="left")
    return joined_df.withColumns(updated_cols).drop("members", "smaller")


def rank_suffixes(symbols_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank suffixes by prefix doubling (Manber and Myers, 1993). Equal suffixes share a ``rank``.

    Each ``symbol`` must be at least the next smaller symbol plus that symbol's row count. Each
    iteration doubles the compared length and skips sequences whose suffixes are all settled.
    """
    df = _rank_by_first_symbol(symbols_df)
    depth = 1
    total = 0
    finished_dfs = []
    while True:
        paired_df = scratch.keep(_with_second_half_rank(df, depth))
        finished_dfs.append(paired_df.filter("not in_use"))
        total = total or paired_df.count()
        if paired_df.filter("in_use").isEmpty():
            return union_all(finished_dfs).drop("second", "in_use")
        depth *= 2
        df = _refine_ranks(
            paired_df.filter("in_use"), depth, block_bits=total.bit_length() // 2
        )


def _compute_match_lengths(pairs_df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Compute ``matched``, the common prefix length of each suffix and its ``neighbour``.

    Suffixes that diverged at a given depth match up to half that depth, so only the remainder is
    compared. The remainder is never longer than their common prefix.
    """
    bounds_df = pairs_df.selectExpr(
        "doc",
        "at as start",
        "neighbour",
        "if(rank = neighbour.rank, length, shiftright(parted_at, 1)) as known",
        "least(2 * known - 1, length, neighbour.length) as most",
    )
    steps_df = bounds_df.withColumn(
        "step", F.expr("explode(sequence(known - 1, most - 1))")
    )
    expected_df = lookup(
        steps_df.withColumn("at", F.expr("start + step")), symbols_df, "at", "doc"
    )
    neighbour_positions_df = expected_df.selectExpr(
        "struct(doc, start as at) as suffix",
        "symbol as expected",
        "step",
        "most",
        "neighbour.doc",
        "neighbour.at + step as at",
    )
    compared_df = lookup(neighbour_positions_df, symbols_df, "at", "doc")
    first_mismatch = F.expr("min(if(symbol = expected, most, step)) as matched")
    return compared_df.groupBy("suffix.doc", "suffix.at").agg(first_mismatch)


def with_common_prefixes(ranked_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``lcp``, the common prefix length of each suffix and its predecessor in the array.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the
    suffix starting one position earlier. Only the remaining (irreducible) pairs are compared, and
    their LCP values sum to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    entries_df = ranked_df.withColumn(
        "entry", F.struct("doc", "at", "before", "length", "rank")
    )
    lagged_df = with_previous(
        entries_df, "entry", ["rank", "doc", "at"], group="symbol"
    )
    pairs_df = scratch.keep(
        lagged_df.withColumn("neighbour", F.get("previous", 0)).drop(
            "entry", "previous"
        )
    )
    irreducible_df = pairs_df.filter(
        "neighbour is not null and (before = neighbour.before) is not true"
    )
    matches_df = _compute_match_lengths(
        irreducible_df, pairs_df.select("doc", "at", "symbol")
    )
    match_end = F.max(F.col("at") + F.coalesce("matched", F.lit(0))).over(
        sequence_window()
    )
    return pairs_df.join(matches_df, ["doc", "at"], "left").select(
        *ranked_df.columns, (match_end - F.col("at")).alias("lcp")
    )


def lcp_intervals(suffixes_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the suffixes in maximal LCP intervals that share at least ``depth`` symbols.

    The input has one row per suffix and search ``depth``, with the minimum occurrence count in
    ``needed``. Both values may depend on the suffix's symbols up to that depth. The output has each
    suffix's ``doc`` and ``at``, plus its interval's common prefix length (``shared``), occurrence
    count (``copies``) and ``first`` occurrence, ordered by ``doc`` and ``at``.
    """
    entry_cols = ["doc", "at", "lcp", "needed"]
    flagged_df = suffixes_df.selectExpr(
        *entry_cols, "rank", "depth", "int(lcp < depth) as opens"
    )
    totals_df = running_totals(flagged_df, ["opens"], ["depth", "rank", "doc", "at"])
    members_df = scratch.keep(
        totals_df.selectExpr(
            *entry_cols, "opens", "opens_before + opens as interval_no"
        )
    )
    intervals_df = members_df.groupBy("interval_no").agg(
        F.expr("min(lcp) filter (where opens = 0) as shared"),
        F.count("*").alias("copies"),
        F.max("needed").alias("needed"),
        F.min(F.struct("doc", "at")).alias("first"),
    )
    positions_df = members_df.select("doc", "at", "interval_no")
    repeated_df = intervals_df.filter("copies > 1 and copies >= needed").drop("needed")
    return lookup(positions_df, repeated_df, "interval_no").drop("interval_no")
