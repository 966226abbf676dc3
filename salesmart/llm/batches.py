"""Apply vectorized functions to a DataFrame's text column in small Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from salesmart.storage import files
from salesmart.storage.scratch import Scratch

# A task's working memory is proportional to the slice size, or to a single text if that is larger.
SLICE_BYTES = 1 << 19
_BYTES_PER_ROW = 256
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "salesmart-modules.zip"
_worker_setup_lock = Lock()


def _build_library_archive() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors' Python workers and limit the Arrow batch size.

    Several copies of each batch are held in memory outside the JVM heap. A limit already set on the
    session is not overridden.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")
    with _worker_setup_lock:
        if not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            path = f"{Scratch(spark).path}/{_ARCHIVE_NAME}"
            files.write_new_bytes(spark, path, _build_library_archive())
            spark.sparkContext.addPyFile(path)


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit(""))).alias("text")


def slice_batches(
    batches: Iterator[pa.RecordBatch], texts: int = 1
) -> Iterator[pa.RecordBatch]:
    """Slice batches by row to about ``SLICE_BYTES``, measured on the last ``texts`` columns."""
    for batch in batches:
        if not batch.num_rows:
            continue
        row_bytes = sum(
            pc.binary_length(column).to_numpy() for column in batch.columns[-texts:]
        )
        slice_ids = np.cumsum(row_bytes + _BYTES_PER_ROW, dtype=np.int64) // SLICE_BYTES
        offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
        for start, end in pairwise(offsets):
            yield batch.slice(start, end - start)


def flat_map_texts(
    docs: DataFrame,
    func: Callable[[list[str]], tuple[np.ndarray, Sequence]],
    schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Map each text to zero or more rows with ``keep_cols`` followed by the columns in ``schema``.

    ``func`` receives complete texts, with nulls as empty strings. It returns the source text index
    of each output row, and the new columns. A new column replaces a kept column of the same name.
    """
    prepare_workers(docs.sparkSession)
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in added_schema.names
    ]
    input_df = docs.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_cols), sanitized_text()
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow's default pool retains freed memory until the worker exits, so NumPy can't reuse it.
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in slice_batches(batches):
            *passthrough, texts = batch.columns
            parent_indices, columns = func(texts.to_pylist())
            new_arrays = [
                pa.array(column, dtype)
                for column, dtype in zip(columns, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*(array.take(parent_indices) for array in passthrough), *new_arrays],
                output_schema.names,
            )

    positional_df = input_df.toDF(
        *(f"c{index}" for index in range(len(input_df.columns)))
    )
    return positional_df.mapInArrow(process_batches, output_schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[list[str]], Sequence],
    schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Like :func:`flat_map_texts`, but ``func`` returns columns with exactly one value per text."""
    return flat_map_texts(
        docs, lambda texts: (np.arange(len(texts)), func(texts)), schema, keep_cols
    )
