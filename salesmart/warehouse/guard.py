"""Reject writes that would orphan stored sales from their date, customer, product or channel.

Refreshes, deliveries, reloads and streams join each item to the dimensions published with it, so
they preserve referential integrity by construction. Writes to individual tables are validated here.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import union_all
from salesmart.operators.joins import lookup
from salesmart.operators.winners import latest_whole
from salesmart.plans.current import (
    CurrentRecords,
    current_customers,
    current_orders,
    current_products,
)
from salesmart.plans.mart import LandedMart
from salesmart.plans.sales import with_date_keys
from salesmart.session import run_concurrently
from salesmart.sources.landing import Sources
from salesmart.sources.layouts import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SourceLayout,
)
from salesmart.storage.ranges import broadcast_if_small
from salesmart.storage.scratch import Scratch
from salesmart.storage.store import Draft, Snapshot, Store
from salesmart.warehouse import dimensions
from salesmart.warehouse.constraints import ConstraintError, find_missing_parent_keys
from salesmart.warehouse.fact import store_fact, broadcast_product_costs
from salesmart.warehouse.refresh import refresh
from salesmart.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    ORDER_HEADERS,
    StarTable,
)

log = logging.getLogger(__name__)

SourceReader = Callable[[SourceLayout], DataFrame]


class OrphanedSalesError(ConstraintError):
    """A write would orphan sales. ``references`` maps each violated key to its orphan count."""

    def __init__(self, sales: int, references: Mapping[str, int]):
        violations = ", ".join(f"{key} in {count}" for key, count in references.items())
        super().__init__(f"the write would orphan {sales} sales, breaking {violations}")
        self.sales, self.references = sales, references


def _find_parents_to_validate(before: Snapshot, after: Snapshot) -> list[StarTable]:
    """Return stored dimensions that may now lack a referenced key. Dimension appends are safe."""
    if not after.paths(FACT_SALES):
        return []
    fact_tables = (FACT_SALES, FACT_SALES.corrections)

    def is_safe(parent: StarTable) -> bool:
        return (
            parent.name in before.tables
            and set(before.paths(parent)) <= set(after.paths(parent))
            and all(
                before.paths(t) == after.paths(t)
                for t in (*fact_tables, parent.corrections)
            )
        )

    return [
        dim
        for dim in FACT_SALES.parents
        if dim.name in after.tables and not is_safe(dim)
    ]


def _check_references(
    snapshot: Snapshot, sales: DataFrame, parents: list[StarTable]
) -> None:
    with Scratch(snapshot.spark) as scratch:
        missing = scratch.keep(
            union_all(find_missing_parent_keys(snapshot, sales, p) for p in parents)
        )
        orphan_sums = (
            F.sum(F.when(F.isnotnull(p.key), F.col("count"))) for p in parents
        )
        key_count, *orphan_counts = missing.agg(F.count("*"), *orphan_sums).first()
        violations = {
            p.key: n for p, n in zip(parents, orphan_counts, strict=True) if n
        }
        if not violations:
            return
        valid = sales
        for key in violations:
            valid = lookup(
                valid,
                broadcast_if_small(missing.select(key), key_count),
                key,
                how="left_anti",
            )
        raise OrphanedSalesError(sales.count() - valid.count(), violations)


@contextmanager
def guarded_update(store: Store) -> Iterator[Draft]:
    """Like ``store.update``, but publish the draft only if the fact's foreign keys are valid."""
    before = store.snapshot()
    with store.update() as draft:
        yield draft
        if parents := _find_parents_to_validate(before, draft):
            _check_references(draft, draft.read(FACT_SALES), parents)


def _rebuild_dimension(draft: Draft, table: StarTable, rows_of: SourceReader) -> None:
    if table is DIM_DATE:
        dimensions.store_dates(draft, rows_of(ORDERS))
    elif table is DIM_CUSTOMER:
        dimensions.store_customers(
            draft, current_customers(rows_of(CUSTOMERS), latest_whole)
        )
    elif table is DIM_PRODUCT:
        dimensions.store_products(
            draft, current_products(rows_of(PRODUCTS), latest_whole)
        )
    else:
        dimensions.seed_channels(draft)


def _prevalidate_foreign_keys(draft: Draft, sources: Sources) -> None:
    """Validate incoming foreign keys to avoid building a fact table that would be rejected."""
    parents = [parent for parent in FACT_SALES.parents if parent.name in draft.tables]
    sales = LandedMart(
        sources, broadcast_product_costs(CurrentRecords.of(sources))
    ).sales()
    with Scratch(draft.spark) as scratch:
        keys = scratch.keep(
            with_date_keys(sales).select(*(parent.key for parent in parents))
        )
        _check_references(draft, keys, parents)


def _rebuild_fact(
    draft: Draft, sources: Sources, rebuilt: Collection[StarTable]
) -> None:
    not_rebuilt = (
        table for table in (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT) if table not in rebuilt
    )
    if any(table.name in draft.tables for table in not_rebuilt):
        _prevalidate_foreign_keys(draft, sources)
    current = CurrentRecords.of(sources)
    if draft.paths(ORDER_HEADERS):
        draft.replace(ORDER_HEADERS, current_orders(sources.orders, latest_whole))
        current = replace(current, orders=draft.read(ORDER_HEADERS))
    store_fact(draft, sources.order_items, current)


def rebuild_tables(
    store: Store, tables: Collection[StarTable], rows_of: SourceReader
) -> Snapshot:
    """Atomically rebuild the given star tables and their quarantine tables from the sources."""
    with guarded_update(store) as draft:
        if parents := [table for table in tables if table is not FACT_SALES]:
            rebuilds = (
                partial(_rebuild_dimension, draft, table, rows_of) for table in parents
            )
            run_concurrently(store.spark, *rebuilds)
        if FACT_SALES in tables:
            _rebuild_fact(draft, Sources.from_layouts(rows_of), parents)
    return draft


def _count_stored_rows(snapshot: Snapshot) -> DataFrame:
    tables = dict(
        date=DIM_DATE, customer=DIM_CUSTOMER, product=DIM_PRODUCT, sale=FACT_SALES
    )
    rows = union_all(
        snapshot.read(t).selectExpr(f"'{kind}' as kind") for kind, t in tables.items()
    )
    return rows.selectExpr(
        *(f"count_if(kind = '{kind}') as {kind}_rows" for kind in tables)
    )


def run_guarded_write_drill(
    store: Store, old_sources: Sources, new_sources: Sources
) -> DataFrame:
    """Load the old sources, attempt six writes in sequence, and return one row per attempt.

    The first attempt writes new sales before their dimensions. The last three overwrite a dimension
    with old data after the new sales are loaded.
    """
    attempts = [
        (new_sources, [FACT_SALES]),
        (new_sources, [DIM_CUSTOMER]),
        (new_sources, [DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES]),
        (old_sources, [DIM_CUSTOMER]),
        (old_sources, [DIM_PRODUCT]),
        (old_sources, [DIM_DATE]),
    ]
    refresh(store, old_sources)
    results = []
    for attempt, (sources, tables) in enumerate(attempts, start=1):
        orphan_count = 0
        try:
            rebuild_tables(store, tables, sources.__getitem__)
        except OrphanedSalesError as error:
            log.info("attempt %d: %s", attempt, error)
            orphan_count = error.sales
        result_exprs = (f"{attempt} as attempt", f"{orphan_count}L as orphaned_sales")
        counts = _count_stored_rows(store.snapshot())
        results.append(
            counts.selectExpr(*result_exprs, f"{not orphan_count} as applied", "*")
        )
    return union_all(results)
