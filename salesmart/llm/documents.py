"""Build document keys and join per-document results back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup

# Broadcast results with up to this many small values to avoid shuffling the document text.
MAX_BROADCAST_VALUES = 1_000_000


def document_key() -> Column:
    """Build the ``doc`` key, which sorts by ``doc_id`` with nulls first.

    Rows with the same ID and text share a key. Different texts with the same ID, or a null ID, get
    distinct keys, ordered by text hash.
    """
    digest = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    return F.struct(F.col("doc_id").alias("id"), digest.alias("digest")).alias("doc")


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and ``text``."""
    return docs.select(document_key(), "text")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and pack all columns into a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def join_on_doc(
    docs: DataFrame, results: DataFrame, how: str, num_values: int | None = None
) -> DataFrame:
    """Join wide rows on ``doc`` to materialized ``results`` with at most one row per document.

    ``num_values`` is the size of ``results`` and defaults to its row count. Small tables are
    broadcast, and large ones use a shuffle join.
    """
    if (results.count() if num_values is None else num_values) <= MAX_BROADCAST_VALUES:
        return docs.join(F.broadcast(results), "doc", how)
    return lookup(docs, results, "doc", how=how)
