"""Load a stream of order items into the sales fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from salesmart.sources.landing import Sources
from salesmart.storage.store import Draft, Store
from salesmart.streaming.sink import store_sink
from salesmart.warehouse.fact import append_items
from salesmart.warehouse.refresh import build_parents
from salesmart.warehouse.schema import FACT_SALES, ORDER_HEADERS
from salesmart.warehouse.stored import read_parent_records


def _apply_batch(draft: Draft, items: DataFrame) -> None:
    append_items(draft, items, read_parent_records(draft, items))


def load_item_stream(
    items: DataFrame, sources: Sources, store: Store
) -> DataStreamWriter:
    """Append each batch's valid items to the sales fact table and quarantine the rest.

    Items are validated against the store's orders and dimensions. If these do not exist yet, they
    are built once from ``sources`` rather than for every batch. There is no watermark, so late
    items are never dropped.
    """
    if not store.has(ORDER_HEADERS):
        with store.update() as draft:
            build_parents(draft, sources)
            draft.declare(FACT_SALES)
    return store_sink(items, store, _apply_batch)
