"""The landing zone: one Parquet file or directory per table, named ``<table>.parquet``.

A landed source has typed fields plus ``row_no``, the row's unique position in its source, and
``load_date``, its delivery date. An id may have several rows; the highest ``row_no`` is the latest.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.layouts import LAYOUTS, SourceLayout
from salesmart.storage.store import Table

STATUS_CHANGES = Table(
    "status_changes",
    {
        "change_id": "bigint",
        "order_id": "bigint",
        "status": "string",
        "changed_at": "timestamp_ntz",
        "published_at": "timestamp_ntz",
    },
)
CSV_RECORDS = Table(
    "csv_records",
    {"record_no": "bigint", "source_name": "string", "record_text": "string"},
)
CSV_FILES = Table(
    "csv_files", {"file_no": "bigint", "source_name": "string", "file_text": "string"}
)


def landed_table(layout: SourceLayout) -> Table:
    """Return the landing table definition for a source."""
    return Table(
        f"src_{layout.name}",
        {"row_no": "bigint", **layout.columns, "load_date": "date"},
    )


def landed_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read all rows of a landed table."""
    return spark.read.schema(table.ddl).parquet(landed_path(data_dir, table))


def read_source(spark: SparkSession, data_dir: str, layout: SourceLayout) -> DataFrame:
    """Read all landed rows of one source."""
    return read_landed(spark, data_dir, landed_table(layout))


def stream_landed(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landed table as a file stream, oldest file first."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep status change events with a non-null order id, status and change timestamp."""
    return changes.filter(
        "order_id is not null and status is not null and changed_at is not null"
    )


@dataclass(frozen=True)
class Sources:
    """The four source DataFrames in the landing schema, including superseded rows."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @classmethod
    def from_layouts(cls, load_fn: Callable[[SourceLayout], DataFrame]) -> Self:
        return cls(**{layout.name: load_fn(layout) for layout in LAYOUTS})

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls.from_layouts(lambda layout: read_source(spark, data_dir, layout))

    def __getitem__(self, layout: SourceLayout) -> DataFrame:
        return getattr(self, layout.name)

    def items(self) -> Iterator[tuple[SourceLayout, DataFrame]]:
        return ((layout, self[layout]) for layout in LAYOUTS)

    def delivered(
        self, *, since: date | None = None, before: date | None = None
    ) -> Self:
        """Filter each source by ``load_date``, from ``since`` (inclusive) to ``before`` (exclusive)."""
        in_range = F.lit(True)
        if since:
            in_range &= F.col("load_date") >= since
        if before:
            in_range &= F.col("load_date") < before
        return self.from_layouts(lambda layout: self[layout].filter(in_range))
