"""Split CSV files into numbered records, in parallel within each file."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.frames import union_all
from salesmart.operators.joins import lookup
from salesmart.operators.ordered import sum_before
from salesmart.session import shuffle_partitions
from salesmart.sources.csv_export import csv_path
from salesmart.sources.csv_lines import (
    SPLIT_KEYS,
    ends_in_quoted_field,
    merge_multiline_records,
)
from salesmart.sources.csv_records import split_fields, split_raw_fields
from salesmart.sources.landing import CSV_RECORDS, landed_path, read_landed
from salesmart.sources.layouts import LAYOUTS, SourceLayout
from salesmart.storage import files
from salesmart.storage.scratch import materialize

_MAX_BROADCAST_SPLITS = 1_000_000
_LANDED_SPLIT_LINES = 4096
_NUMBER_WIDTH = 20


class HeaderError(ValueError):
    """Raised when a CSV header is missing a field that the warehouse needs."""


class FileParseResult(NamedTuple):
    """Records from valid files, plus ``source_name``, ``file`` and ``header`` of rejected files."""

    records: DataFrame
    incomplete_headers: DataFrame


def _split_on_carriage_returns(df: DataFrame) -> DataFrame:
    """Split LF-delimited text on CR, returning each ``line`` with its LF, CRLF or CR ending."""
    segments_sql = r"if(contains(value, '\r'), split(value, '\r'), array(value))"
    segmented = df.selectExpr(
        "*", f"{segments_sql} as pieces", r"endswith(value, '\r') as paired"
    )
    exploded = segmented.select(
        "*", F.posexplode_outer("pieces").alias("place", "line")
    )
    last_index_sql = "size(pieces) - 1 - int(paired)"
    line = F.col("line")
    return exploded.filter(f"place <= {last_index_sql}").select(
        "source_name",
        *SPLIT_KEYS,
        F.monotonically_increasing_id().alias("position"),
        line,
        F.expr(
            rf"if(place < {last_index_sql}, '\r', if(paired, '\r\n', '\n')) as ending"
        ),
        ends_in_quoted_field(line).alias("opens"),
    )


def _read_text(spark: SparkSession, data_dir: str, layout: SourceLayout) -> DataFrame:
    return spark.read.text(csv_path(data_dir, layout), lineSep="\n").select(
        F.lit(layout.name).alias("source_name"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        "value",
    )


def _literal_by_source(value_fn: Callable[[SourceLayout], object]) -> Column:
    """Build an expression that selects a literal based on the row's source."""
    cases = (
        F.when(F.col("source_name") == layout.name, F.lit(value_fn(layout)))
        for layout in LAYOUTS
    )
    return F.coalesce(*cases)


def _natural_sort_key(col_name: str) -> Column:
    """Build a natural sort key by zero-padding numbers, so that part-9 precedes part-10."""
    padded = F.regexp_replace(col_name, r"\d+", "0" * _NUMBER_WIDTH + "$0")
    return F.regexp_replace(padded, rf"\d*(\d{{{_NUMBER_WIDTH}}})", "$1")


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return one row per file split, with the number of preceding lines in ``before``."""
    is_declared_header = F.col("line") == _literal_by_source(
        lambda layout: layout.header
    )
    splits = lines.groupBy("source_name", *SPLIT_KEYS).agg(
        F.min("position").alias("first"),
        F.count("*").alias("size"),
        ((F.col("split_start") == 0) & ~F.min_by(is_declared_header, "position")).alias(
            "own_header"
        ),
        F.bool_or("opens").alias("has_opening"),
    )
    window = Window.orderBy(_natural_sort_key("file"), *SPLIT_KEYS)
    return splits.withColumn("before", sum_before("size", window))


def _find_custom_headers(records: DataFrame) -> DataFrame:
    """Return headers that differ from the layout, with the declared fields' indexes in ``places``.

    If a column name is duplicated, its last occurrence is used.
    """
    names = split_fields(F.col("record_text"))
    declared_fields = _literal_by_source(lambda layout: list(layout.columns))
    needed_fields = _literal_by_source(lambda layout: layout.needed)

    def last_index_of(name: Column) -> Column:
        return F.size(names) - F.nullifzero(F.array_position(F.reverse(names), name))

    return records.filter("is_own_header").select(
        "source_name",
        "file",
        F.col("record_text").alias("header"),
        F.transform(declared_fields, last_index_of).alias("places"),
        F.size(F.array_except(needed_fields, F.coalesce(names, F.array()))).alias(
            "lacking"
        ),
    )


def _reorder_fields(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Reorder fields to match the layout in files with custom headers, and drop those headers."""
    text = F.col("record_text")
    reordered = F.expr(
        "array_join(transform(places, place -> get(fields, int(place))), ',', '')"
    )
    return (
        lookup(records, headers.drop("source_name"), "file", how="left")
        .filter("header is null or lacking = 0 and record_text != header")
        .withColumn(
            "fields",
            F.when(F.isnotnull("places") & (text != ""), split_raw_fields(text)),
        )
        .withColumn(
            "record_text", F.when(F.isnotnull("fields"), reordered).otherwise(text)
        )
    )


def _assemble_records(raw_lines: DataFrame) -> FileParseResult:
    """Assemble records from LF-delimited lines, which must be ordered within each file split."""
    # Positions depend on how the files were split, so materialize them before use.
    unnumbered_lines = materialize(_split_on_carriage_returns(raw_lines))
    splits = materialize(_compute_split_offsets(unnumbered_lines))
    split_count, custom_header_count, multiline_sources = splits.selectExpr(
        "count(*)",
        "count_if(own_header)",
        "collect_set(source_name) filter (where has_opening)",
    ).first()
    offsets = splits.drop("source_name")
    if split_count <= _MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    lines = unnumbered_lines.join(offsets, SPLIT_KEYS).selectExpr(
        "*",
        "before + position - first + 1 as line_no",
        "before + size as split_end",
        "position = first as starts_split",
        "own_header and position = first as is_own_header",
    )
    if multiline_sources:
        needs_merge = F.col("source_name").isin(multiline_sources)
        lines = union_all(
            [
                lines.filter(~needs_merge),
                merge_multiline_records(lines.filter(needs_merge)),
            ]
        )
    records = lines.withColumnsRenamed({"line_no": "record_no", "line": "record_text"})
    headers = _find_custom_headers(records).limit(0)
    if custom_header_count:
        headers = materialize(_find_custom_headers(records))
        records = _reorder_fields(records, headers)
    incomplete_headers = headers.filter("lacking > 0").select(
        "source_name", "file", "header"
    )
    return FileParseResult(records.select(*CSV_RECORDS.columns), incomplete_headers)


def parse_landed_files(landed_files: DataFrame) -> FileParseResult:
    """Parse records from a landed table with one row per file, ignoring unknown sources.

    A single task splits each file into lines. The lines are then repartitioned in fixed-size
    blocks, which serve as the file's splits.
    """
    known_files = landed_files.filter(
        F.col("source_name").isin([layout.name for layout in LAYOUTS])
    )
    text = F.regexp_replace("file_text", r"\r?\n\z", "")
    lines = known_files.filter("file_text != ''").select(
        "source_name",
        F.col("file_no").cast("string").alias("file"),
        F.posexplode_outer(F.split(text, "\n")).alias("at", "value"),
    )
    return _assemble_records(
        lines.withColumn("split_start", F.col("at") - F.col("at") % _LANDED_SPLIT_LINES)
        .repartition(shuffle_partitions(landed_files.sparkSession), *SPLIT_KEYS)
        .sortWithinPartitions("source_name", "file", "at")
    )


def read_csv_files(
    spark: SparkSession, data_dir: str, layouts: Sequence[SourceLayout] = LAYOUTS
) -> DataFrame:
    """The records of ``customers.csv``, ``products.csv``, ``orders.csv`` and ``order_items.csv``.

    Each is a UTF-8 file with a header, or a folder of such files that follow each other by name.
    Lines end in LF, CRLF or CR. ``record_no`` rises through a source, so an id's last row can be
    told. Lines are not shuffled unless their source has very many records with line breaks.
    """
    result = _assemble_records(
        union_all(_read_text(spark, data_dir, layout) for layout in layouts)
    )
    if invalid := result.incomplete_headers.orderBy("file").first():
        raise HeaderError(
            f"the header of {invalid.file} lacks a field that the warehouse needs"
        )
    return result.records


def read_csv_records(
    spark: SparkSession, data_dir: str, layouts: Sequence[SourceLayout] = LAYOUTS
) -> DataFrame:
    """Read the landed CSV records table, falling back to the given sources' CSV files."""
    if files.exists(spark, landed_path(data_dir, CSV_RECORDS)):
        return read_landed(spark, data_dir, CSV_RECORDS)
    return read_csv_files(spark, data_dir, layouts)
