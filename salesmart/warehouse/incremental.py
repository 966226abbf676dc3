"""Load the warehouse incrementally, one delivery at a time.

After each delivery, the star schema matches a full refresh over all deliveries so far, except that
each sale keeps its original id. Only three kinds of item are validated: newly delivered items,
quarantined items, and stored sales affected by the delivery. New sales are appended and all other
changes are written as corrections, so the write volume is proportional to the amount of changed
data.
"""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.domain import COMPLETED
from salesmart.functions.calendar import month_id
from salesmart.functions.money import TOTAL_AMOUNT
from salesmart.operators.frames import constant_rows, union_all
from salesmart.operators.joins import lookup
from salesmart.operators.winners import earliest
from salesmart.plans import dimensions
from salesmart.plans.current import (
    current_customers,
    current_orders,
    current_products,
    segment_ok,
)
from salesmart.plans.mart import ITEM_COLUMNS
from salesmart.session import run_concurrently
from salesmart.sources.landing import Sources
from salesmart.storage.corrections import apply_diff
from salesmart.storage.ranges import broadcast_if_small, read_by_ids
from salesmart.storage.scratch import Scratch
from salesmart.storage.store import Draft, Snapshot, Store, Table
from salesmart.warehouse.dimensions import add_dates
from salesmart.warehouse.fact import HIGHEST_SALE_ID, take_in
from salesmart.warehouse.refresh import build_star
from salesmart.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    ORDER_HEADERS,
    REJECTED_CUSTOMERS,
    REJECTED_ITEMS,
    REJECTED_PRODUCTS,
)
from salesmart.warehouse.stored import read_parent_records

DELIVERY_LOG = Table(
    "delivery_log",
    {
        "step": "int",
        "sale_rows": "bigint",
        "inserted": "bigint",
        "deleted": "bigint",
        "completed_net": TOTAL_AMOUNT,
        "completed_margin": TOTAL_AMOUNT,
    },
)

# Metadata key for the fingerprints of applied deliveries, keyed by step in arrival order.
_DELIVERIES = "deliveries"
# Metadata key for the fingerprint of the fact table's files when totals were last logged.
_FACT_FINGERPRINT_KEY = "logged_fact"
_SALE_ID_NULLS_LAST = f"coalesce(sale_id, {2**63 - 1})"


class DeliveryChangedError(ValueError):
    """Raised when a step other than the most recent one is replayed with different rows."""


def _find_affected_ids(snapshot: Snapshot, delivery: Sources) -> DataFrame:
    """Return the ids whose stored sales a delivery may change, one per row; orders include a month.

    These cover existing orders that were redelivered or received items, stored customers delivered
    with an invalid segment, and products whose cost changed.
    """
    order_ids = union_all(
        df.select("order_id") for df in (delivery.orders, delivery.order_items)
    )
    headers = read_by_ids(snapshot, ORDER_HEADERS, order_ids)
    invalid_customers = delivery.customers.filter(~segment_ok()).select("customer_id")
    costs = current_products(delivery.products).selectExpr(
        "product_id", "row_no as new_row_no", "unit_cost as new_cost"
    )
    superseded = (
        snapshot.read(DIM_PRODUCT)
        .join(costs, "product_id")
        .filter("new_row_no > row_no")
    )
    return union_all(
        [
            headers.select("order_id", month_id("order_date").alias("month_id")),
            invalid_customers.join(
                snapshot.read(DIM_CUSTOMER), "customer_id", "left_semi"
            ),
            superseded.filter("new_cost is distinct from unit_cost").select(
                "product_id"
            ),
        ]
    ).distinct()


def _find_stale_sales(
    snapshot: Snapshot, delivery: Sources, scratch: Scratch
) -> DataFrame:
    """Find affected sales in one fact scan, pruning by month if only orders are affected."""
    affected = scratch.keep(_find_affected_ids(snapshot, delivery))
    keys = ("order_id", "customer_id", "product_id")
    months, *counts = affected.agg(
        F.collect_set("month_id"), *map(F.count, keys)
    ).first()

    def filter_affected(sales: DataFrame) -> DataFrame:
        is_stale = F.lit(False)
        for key, count in zip(keys, counts, strict=True):
            if count:
                ids = (
                    affected.select(key)
                    .dropna()
                    .distinct()
                    .withColumn(f"{key}_is_news", F.lit(True))
                )
                sales = lookup(sales, broadcast_if_small(ids, count), key, how="left")
                is_stale |= F.col(f"{key}_is_news")
        return sales.filter(is_stale).select(*FACT_SALES.columns)

    partitions = None if any(counts[1:]) else months
    return scratch.keep(snapshot.read_picked(FACT_SALES, filter_affected, partitions))


def _merge_dimension(
    draft: Draft,
    delivered: DataFrame,
    current: Callable[[DataFrame], DataFrame],
    *parts: tuple[Table, Callable[[DataFrame], DataFrame]],
) -> None:
    """Merge rows into a dimension and its quarantine table, given as (table, selector) pairs."""
    stored = [
        draft.read(table).join(delivered, table.key, "left_semi") for table, _ in parts
    ]
    with Scratch(draft.spark) as scratch:
        latest_records = scratch.keep(current(union_all([*stored, delivered])))
        for (table, select_rows), before in zip(parts, stored, strict=True):
            apply_diff(draft, table, before, select_rows(latest_records))


def _merge_parents(draft: Draft, delivery: Sources) -> None:
    customers = (DIM_CUSTOMER, dimensions.customer_dimension)
    rejected_customers = (REJECTED_CUSTOMERS, dimensions.refused_customers)
    products = (DIM_PRODUCT, dimensions.product_dimension)
    rejected_products = (REJECTED_PRODUCTS, dimensions.refused_products)
    merge = partial(_merge_dimension, draft)
    run_concurrently(
        draft.spark,
        lambda: add_dates(draft, delivery.orders),
        lambda: merge(
            delivery.customers, current_customers, customers, rejected_customers
        ),
        lambda: merge(delivery.products, current_products, products, rejected_products),
        lambda: draft.append(ORDER_HEADERS, current_orders(delivery.orders)),
    )


def _signed_deltas(sales: DataFrame, sign: int) -> DataFrame:
    """Return each sale's signed contribution to the delivery log totals."""
    return sales.selectExpr(
        f"{sign} as sale_rows",
        f"if(status = '{COMPLETED}', {sign} * net_revenue, 0) as completed_net",
        f"if(status = '{COMPLETED}', {sign} * gross_margin, 0) as completed_margin",
    )


def _merge_delivery(
    previous: Snapshot, draft: Draft, delivery: Sources, scratch: Scratch
) -> list[DataFrame]:
    """Merge a delivery into the draft and return the deltas to apply to the delivery log."""
    if ORDER_HEADERS.name not in previous.tables:
        build_star(draft, delivery)
        counts = constant_rows(
            draft.spark, [{"inserted": draft.marks[HIGHEST_SALE_ID]}]
        )
        old_sales = previous.read(FACT_SALES)
        new_sales = draft.read(FACT_SALES)
        return [counts, _signed_deltas(old_sales, -1), _signed_deltas(new_sales, 1)]
    stale_sales, _ = run_concurrently(
        draft.spark,
        lambda: _find_stale_sales(previous, delivery, scratch),
        lambda: _merge_parents(draft, delivery),
    )
    quarantined = previous.read(REJECTED_ITEMS)
    stored_items = stale_sales.select("sale_id", "order_id", *ITEM_COLUMNS)
    candidates = union_all(
        [stored_items, quarantined.drop("reason"), delivery.order_items]
    )
    # Item rows can be duplicated, e.g. after a reload. Deduplicate, keeping the oldest sale id.
    items = scratch.keep(earliest(candidates, "row_no", by=_SALE_ID_NULLS_LAST))
    is_new = F.col("sale_id") > previous.marks.get(HIGHEST_SALE_ID, 0)
    with take_in(draft, items, read_parent_records(draft, items)) as result:
        sales = scratch.keep(FACT_SALES.conform(result.sales))
        draft.append(FACT_SALES, sales.filter(is_new))
        run_concurrently(
            draft.spark,
            lambda: apply_diff(draft, FACT_SALES, stale_sales, sales.filter(~is_new)),
            lambda: apply_diff(draft, REJECTED_ITEMS, quarantined, result.refused),
        )
    counts = constant_rows(
        draft.spark, [{"inserted": result.inserted, "deleted": result.deleted}]
    )
    return [counts, _signed_deltas(stale_sales, -1), _signed_deltas(sales, 1)]


def _fingerprint_fact_files(snapshot: Snapshot) -> str:
    paths = snapshot.paths(FACT_SALES) + snapshot.paths(FACT_SALES.corrections)
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()


def _log_step(
    previous: Snapshot, draft: Draft, step: int, deltas: list[DataFrame]
) -> None:
    """Log the step's running totals, re-aggregating the fact only if another job changed it."""
    entries = previous.read(DELIVERY_LOG)
    if previous.marks.get(_FACT_FINGERPRINT_KEY) == _fingerprint_fact_files(previous):
        last_step = list(previous.marks[_DELIVERIES])[-1]
        baseline = entries.filter(f"step = {last_step}").drop("inserted", "deleted")
    else:
        baseline = _signed_deltas(previous.read(FACT_SALES), 1)
    prior_counts = entries.filter(f"step = {step}").select("inserted", "deleted")
    totals = (
        f"nvl(sum({name}), 0) as {name}"
        for name in DELIVERY_LOG.columns
        if name != "step"
    )
    entry = union_all([baseline, prior_counts, *deltas]).selectExpr(
        f"{step} as step", *totals
    )
    draft.replace(
        DELIVERY_LOG, entries.filter(f"step != {step}").union(entry).repartition(1)
    )
    draft.marks[_FACT_FINGERPRINT_KEY] = _fingerprint_fact_files(draft)


def _fingerprint_delivery(delivery: Sources) -> list[int]:
    """Return a delivery's row count and an order-independent hash of its source row numbers."""
    hashes = union_all(
        df.selectExpr(f"xxhash64('{layout.name}', row_no) as mark")
        for layout, df in delivery.items()
    )
    return list(hashes.selectExpr("count(*)", "bit_xor(mark)").first())


def apply_delivery(store: Store, step: int, delivery: Sources) -> bool:
    """Merge the delivery numbered ``step`` into the warehouse, creating the warehouse if needed.

    The tables, the ``DELIVERY_LOG`` entry and the step's completion marker are published
    atomically. Replaying a step with the same rows is a no-op and returns ``False``. Only the most
    recent step may be replayed with additional rows.
    """
    previous = store.snapshot()
    fingerprint = _fingerprint_delivery(delivery)
    applied = previous.marks.get(_DELIVERIES, {})
    if applied.get(str(step)) == fingerprint:
        return False
    if str(step) in list(applied)[:-1]:
        raise DeliveryChangedError(
            f"step {step} is done but has other rows; give them a new step"
        )
    with store.update() as draft, Scratch(store.spark) as scratch:
        _log_step(
            previous, draft, step, _merge_delivery(previous, draft, delivery, scratch)
        )
        draft.marks[_DELIVERIES] = {**applied, str(step): fingerprint}
    return True
