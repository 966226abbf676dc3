"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Both sides are converted to templates, whose token windows are hashed and joined. Windows that match
an item at the same document offset form an alignment. An alignment is valid only if its slots are
consistent: the item's names and units must map one-to-one to their replacements. Numbers may change
freely.

A fixed-size Bloom filter prunes nearly all corpus windows before the shuffle. It has no false
negatives, regardless of benchmark size.

Many items and documents may share boilerplate, such as an instruction. Items with the same
boilerplate windows form a group, which is aligned once per document. The result applies to every
member except those that also match the document on a non-boilerplate window, which are aligned
individually. The output is equivalent to an all-pairs comparison.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import flat_map_texts
from salesmart.llm.documents import select_keyed_text, pack_rows, join_on_doc
from salesmart.llm.expressions import let
from salesmart.llm.templates import NUMBER, Template, generate_template_variants
from salesmart.operators.frames import union_all
from salesmart.operators.joins import lookup
from salesmart.session import shuffle_partitions
from salesmart.storage.scratch import materialize

# Windows with fewer words would match by chance. A placeholder counts as a fraction of a word.
_MIN_WORDS, _WORDS_PER_SLOT = 4, 0.25
_MIN_COVERAGE = 0.85
# Windows shared by more than this many items are boilerplate. The value does not affect results.
STOCK_ITEMS = 8
_FILTER_BITS = 26
_PROBE_SHIFTS = (0, _FILTER_BITS)
_WINDOW_SCHEMA = (
    "reading byte, window long, start int, width int, tokens int, "
    "slots array<struct<kind: byte, value: long>>"
)
_PAIR_KEYS = ["doc", "item", "reading"]
_PositionSelector = Callable[[Template, int, np.ndarray], np.ndarray]


class _GroupLeaks(NamedTuple):
    """Group-level ``leaks``, which apply to all ``members`` except the pairs in ``singly``."""

    leaks: DataFrame
    members: DataFrame
    singly: DataFrame


def _extract_windows(
    df: DataFrame, key: str, widths: Sequence[int], select_positions: _PositionSelector
) -> DataFrame:
    """Extract each text's windows for all ``widths``, starting where ``select_positions`` specifies."""

    def build_window_table(variant_id: int, template: Template, width: int) -> pa.Table:
        hashes = template.window_hashes(width)
        starts = select_positions(template, width, hashes)
        parent_indices = np.searchsorted(template.bounds, starts, "right") - 1
        text_starts = template.bounds[parent_indices]
        text_ends = template.bounds[parent_indices + 1]
        slots = template.slots(starts, width)
        columns = {
            "owner": parent_indices,
            "reading": np.full(len(starts), variant_id),
            "window": hashes[starts].view(np.int64),
            "start": starts - text_starts,
            "width": np.full(len(starts), width),
            "tokens": text_ends - text_starts,
            "slots": slots,
        }
        word_counts = width - (1 - _WORDS_PER_SLOT) * slots.value_lengths().to_numpy()
        return pa.table(columns).filter(
            (starts + width <= text_ends) & (word_counts >= _MIN_WORDS)
        )

    def compute_windows(texts: list[str]) -> tuple[np.ndarray, list]:
        windows = pa.concat_tables(
            build_window_table(variant_id, template, width)
            for variant_id, template in enumerate(generate_template_variants(texts))
            for width in widths
        )
        parent_indices, *columns = (
            column.combine_chunks() for column in windows.columns
        )
        return parent_indices.to_numpy(), columns

    return flat_map_texts(df, compute_windows, _WINDOW_SCHEMA, [key])


def _extract_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Extract all windows of each distinct item. An item shorter than ``window`` is one window."""

    def select_positions(
        template: Template, width: int, hashes: np.ndarray
    ) -> np.ndarray:
        if width == window:
            return np.arange(len(hashes))
        return template.bounds[:-1][np.diff(template.bounds) == width]

    distinct_items = benchmark.groupBy("text").agg(F.min("item_id").alias("doc_id"))
    items = select_keyed_text(distinct_items).withColumnRenamed("doc", "item")
    return _extract_windows(
        items, "item", range(min(_MIN_WORDS, window), window + 1), select_positions
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the window hashes, packed into 64-bit words."""
    mask = (1 << _FILTER_BITS) - 1
    probes = (F.shiftright("window", shift).bitwiseAND(mask) for shift in _PROBE_SHIFTS)
    nonzero_words = (
        windows.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))"))
    )
    word_indices, word_values = (
        column.to_numpy() for column in nonzero_words.toArrow().columns
    )
    bloom_filter = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    bloom_filter[word_indices] = word_values
    return bloom_filter


def _find_candidate_windows(
    docs: DataFrame, item_windows: DataFrame, window: int
) -> DataFrame:
    """Return the document windows that pass the Bloom filter."""
    bloom_filter = _build_bloom_filter(item_windows)
    widths = {
        window,
        *(row.width for row in item_windows.select("width").distinct().collect()),
    }

    def select_positions(
        template: Template, width: int, hashes: np.ndarray
    ) -> np.ndarray:
        starts = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit = hashes.view(np.int64)[starts] >> shift & (1 << _FILTER_BITS) - 1
            starts = starts[bloom_filter[bit >> 6] >> (bit & 63) & 1 == 1]
        return starts

    return _extract_windows(
        select_keyed_text(docs), "doc", sorted(widths), select_positions
    )


def _required_tokens(min_tokens: int) -> Column:
    """Return how many of an item's ``tokens`` must match to flag a document as contaminated."""
    return F.least(F.col("tokens") * _MIN_COVERAGE, F.lit(min_tokens))


def _find_boilerplate_windows(item_windows: DataFrame) -> DataFrame:
    item_counts = item_windows.groupBy("window", "reading").agg(
        F.count_distinct("item").alias("items")
    )
    frequent_windows = item_counts.filter(F.col("items") > STOCK_ITEMS)
    return lookup(item_windows, frequent_windows, "window", "reading", how="left_semi")


def _group_items_by_boilerplate(boilerplate: DataFrame, min_tokens: int) -> DataFrame:
    """Assign each item with boilerplate a ``group`` (its lowest item key) and the group ``size``.

    Items in a group share the same windows at the same relative offsets, the same repetition
    pattern of names and units, and the same required token count, so their boilerplate flags the
    same documents. ``origin`` is the start of an item's first boilerplate window, and ``wording``
    holds a hash of each window's slots.
    """

    def get_relative_starts(windows: Column) -> Column:
        return F.transform(
            windows, lambda window: window["start"] - windows[0]["start"]
        )

    def get_first_occurrences(slots: Column) -> Column:
        return F.transform(slots, lambda slot: F.array_position(slots, slot))

    sorted_windows = F.sort_array(F.collect_list(F.struct("start", "window", "slots")))
    non_numeric_slots = F.filter(
        F.flatten("windows.slots"), lambda slot: slot["kind"] != NUMBER
    )
    starts = get_relative_starts(F.col("windows"))
    signature_cols = (
        "windows.window",
        starts,
        let(non_numeric_slots, get_first_occurrences),
    )
    slot_hashes = F.zip_with(
        starts, "windows.slots", lambda start, slots: F.xxhash64(start, slots)
    )
    signatures = (
        boilerplate.groupBy("item", "reading", "tokens")
        .agg(sorted_windows.alias("windows"), F.min("start").alias("origin"))
        .withColumns(
            {
                "outline": F.xxhash64(_required_tokens(min_tokens), *signature_cols),
                "wording": slot_hashes,
            }
        )
        .drop("windows")
    )
    groups = signatures.groupBy("outline", "reading").agg(
        F.min("item").alias("group"), F.count("*").alias("size")
    )
    return lookup(signatures, groups, "outline", "reading").drop("outline")


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Return consistent alignments with their ``matched`` windows and whether any slot changed.

    An alignment has at most one match per item window, which bounds the aggregation group size.
    """
    offset_matches = matches.selectExpr(
        "doc",
        "item",
        "reading",
        "tokens",
        "found_at - start as offset",
        "struct(start, width, xxhash64(start, filled) as filling) as matched",
        "zip_with(slots, filled, (a, b) -> (a.kind, a.value as old, b.value as new)) as swaps",
    )
    alignments = offset_matches.groupBy(*_PAIR_KEYS, "tokens", "offset").agg(
        F.collect_set("matched").alias("matched"),
        F.array_distinct(F.flatten(F.collect_set("swaps"))).alias("swaps"),
    )
    non_numeric_swaps = F.filter("swaps", lambda swap: swap["kind"] != NUMBER)
    old_count, new_count = (
        F.size(F.array_distinct(non_numeric_swaps[side])) for side in ("old", "new")
    )
    has_changes = F.exists("swaps", lambda swap: swap["old"] != swap["new"])
    return alignments.filter(
        F.least(old_count, new_count) == F.size(non_numeric_swaps)
    ).withColumn("changed", has_changes)


def _find_contaminated_pairs(matches: DataFrame, min_tokens: int) -> DataFrame:
    """Return document-item pairs with enough tokens ``found``, and slot hashes in ``fillings``.

    Only each window's min and max hash are kept: two distinct hashes are enough to show that its
    slot values differ from any item's.
    """
    windows = (
        _aggregate_alignments(matches)
        .select(*_PAIR_KEYS, "tokens", "changed", F.inline("matched"))
        .groupBy(*_PAIR_KEYS, "tokens", "start", "width")
        .agg(
            F.bool_or("changed").alias("changed"),
            F.array(F.min("filling"), F.max("filling")).alias("fillings"),
        )
    )
    covered_positions = F.flatten(
        F.collect_list(F.expr("sequence(start, start + width - 1)"))
    )
    pairs = windows.groupBy(*_PAIR_KEYS, "tokens").agg(
        F.size(F.array_distinct(covered_positions)).alias("found"),
        F.bool_or("changed").alias("changed"),
        F.array_distinct(F.flatten(F.collect_list("fillings"))).alias("fillings"),
    )
    return pairs.filter(F.col("found") >= _required_tokens(min_tokens))


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int, min_tokens: int
) -> tuple[DataFrame, _GroupLeaks | None]:
    """Return item-level and group-level leaks. The latter is None if there is no boilerplate."""
    item_windows = materialize(_extract_item_windows(benchmark, window))
    candidates = _find_candidate_windows(docs, item_windows, window).selectExpr(
        "doc", "reading", "window", "start as found_at", "slots as filled"
    )
    boilerplate = materialize(_find_boilerplate_windows(item_windows))
    if boilerplate.isEmpty():
        return (
            _find_contaminated_pairs(
                lookup(candidates, item_windows, "window", "reading"), min_tokens
            ),
            None,
        )
    candidates = materialize(candidates)
    members = materialize(_group_items_by_boilerplate(boilerplate, min_tokens))

    non_boilerplate = item_windows.join(
        boilerplate, ["item", "reading", "start"], "left_anti"
    )
    direct_matches = lookup(candidates, non_boilerplate, "window", "reading")
    individual_pairs = materialize(direct_matches.select(*_PAIR_KEYS).distinct())
    pair_boilerplate = lookup(individual_pairs, boilerplate, "item", "reading")
    individual_matches = direct_matches.unionByName(
        candidates.join(pair_boilerplate, ["doc", "window", "reading"])
    )

    representatives = members.filter("item = group").select("item", "reading", "origin")
    group_windows = boilerplate.join(representatives, ["item", "reading"]).withColumn(
        "start", F.expr("start - origin")
    )
    pairs_by_group = lookup(individual_pairs, members, "item", "reading").groupBy(
        "doc", "group", "reading", "size"
    )
    group_leaks = (
        _find_contaminated_pairs(
            lookup(candidates, group_windows, "window", "reading"), min_tokens
        )
        .selectExpr("doc", "item as group", "reading", "found", "fillings")
        .join(
            pairs_by_group.count().filter("count = size"),
            ["doc", "group", "reading"],
            "left_anti",
        )
    )
    return _find_contaminated_pairs(individual_matches, min_tokens), _GroupLeaks(
        group_leaks, members, individual_pairs
    )


def _expand_group_leaks(groups: _GroupLeaks) -> DataFrame:
    """Expand group leaks to one row per member item, with its own ``tokens`` and ``changed``."""
    # The join can fan out heavily, so set the partition count instead of sizing by input bytes.
    repartitioned = groups.leaks.repartition(
        shuffle_partitions(groups.leaks.sparkSession), "doc"
    )
    return (
        lookup(repartitioned, groups.members, "group", "reading")
        .withColumn("changed", F.size(F.array_except("fillings", "wording")) > 0)
        .join(groups.singly, _PAIR_KEYS, "left_anti")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``reworded`` for each document-item match.

    An item matches if consistent alignments cover ``min_tokens`` of its tokens, or 85% of them.
    ``coverage`` is the fraction covered, and ``reworded`` is true if a slot value differs. Case and
    punctuation are ignored. Items made up almost entirely of numbers and names only match verbatim.
    A document containing text shared by many items gets one row per item.

    Null texts, empty texts and items with fewer than four tokens never match. Identical items are
    deduplicated to the lowest ID, and duplicate documents are reported once. Null IDs are
    preserved, and other columns are ignored.
    """
    match_score = F.expr("struct(found / tokens as coverage, not changed as verbatim)")
    leaks, groups = _find_leaks(docs, benchmark, window, min_tokens)
    if groups:
        leaks = union_all([leaks, _expand_group_leaks(groups)])
    best_matches = leaks.groupBy("doc", "item").agg(F.max(match_score).alias("best"))
    return best_matches.selectExpr(
        "doc.id as doc_id",
        "item.id as item_id",
        "best.coverage",
        "not best.verbatim as reworded",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, leaving other rows unchanged."""
    leaks, groups = _find_leaks(docs, benchmark, window, min_tokens)
    if groups:
        leaks = union_all([leaks, groups.leaks])
    contaminated_keys = materialize(leaks.select("doc").distinct())
    return join_on_doc(pack_rows(docs), contaminated_keys, "left_anti").select("row.*")
