"""Export the sources as CSV files for downstream systems, and read exports back."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import run_concurrently
from salesmart.sources.landing import Sources
from salesmart.sources.layouts import LAYOUTS, SourceLayout
from salesmart.storage import files
from salesmart.storage.store import Store, Table
from salesmart.storage.upkeep import SPARE_EXPORTS

# Cap the file size, because a multiline CSV file is not splittable and is read by a single task.
RECORDS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_path(base_dir: str, layout: SourceLayout) -> str:
    """Return the path of a source's CSV file or directory of CSV files."""
    return f"{base_dir}/{layout.name}.csv"


def export_sources(store: Store, sources: Sources, keep_order: bool = False) -> str:
    """Write one CSV directory per source and return their parent directory.

    The returned path is always :func:`current_export_path`. The sources are staged first; once all
    four are complete, the previous export is moved aside and the new one is renamed into place.
    Sorting requires a shuffle, so the last row for an id is only guaranteed to be its latest
    version if ``keep_order`` is set.
    """

    def write_source(layout: SourceLayout, output_dir: str) -> None:
        df = sources[layout].orderBy("row_no") if keep_order else sources[layout]
        writer = df.select(*layout.columns).write.options(**_CSV_OPTIONS, emptyValue="")
        writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
            csv_path(output_dir, layout)
        )

    spark = store.spark
    export_dir = current_export_path(store)
    tmp_path = f"{store.root}/{SPARE_EXPORTS}/{uuid4().hex}"
    run_concurrently(
        spark, *(partial(write_source, layout, f"{tmp_path}-new") for layout in LAYOUTS)
    )
    if files.exists(spark, export_dir):
        files.rename(spark, export_dir, f"{tmp_path}-replaced")
    files.rename(spark, f"{tmp_path}-new", export_dir)
    return export_dir


def current_export_path(store: Store) -> str:
    """Return the directory of the store's latest complete export, for downstream systems."""
    return f"{store.root}/export"


def read_export(
    spark: SparkSession, export_dir: str, layout: SourceLayout
) -> DataFrame:
    """Read an exported source with its schema. Empty strings become null; malformed data fails."""
    reader = spark.read.schema(Table(layout.name, layout.columns).ddl).options(
        **_CSV_OPTIONS
    )
    strict_reader = reader.options(multiLine=True, mode="FAILFAST", enforceSchema=False)
    return strict_reader.csv(csv_path(export_dir, layout))
