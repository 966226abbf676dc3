"""Load order items into the sales fact table."""

import logging
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import sum_columns
from salesmart.operators.frames import union_all
from salesmart.operators.joins import lookup
from salesmart.operators.numbering import fill_keys, with_runs
from salesmart.operators.sizing import task_count
from salesmart.plans.current import CurrentRecords
from salesmart.plans.mart import MEASURES
from salesmart.plans.sales import (
    ITEM_RULES,
    NO_ORDER,
    ORDER_RULES,
    accepted_sales,
    validate_items,
    first_failed_rule,
    items_with_products,
    orders_with_customers,
    passes,
    refused_items,
    with_date_keys,
)
from salesmart.session import run_concurrently
from salesmart.storage.ranges import broadcast_if_small
from salesmart.storage.scratch import Scratch
from salesmart.storage.store import Draft, Table
from salesmart.warehouse.schema import FACT_SALES, REJECTED_ITEMS

log = logging.getLogger(__name__)

# High-water mark for sale ids. It is stored separately from the rows so that ids are never reused.
HIGHEST_SALE_ID = "highest_sale_id"

SALE_IDS = Table(
    "sale_ids", {"sale_id": "bigint", "row_no": "bigint", "order_item_id": "bigint"}
)

# Order columns copied to each sale, and the additional flags needed by the validation rules.
_ORDER_FIELDS = ("order_date", "customer_id", "channel_id", "status")
_ORDER_FLAGS = ("order_known", "customer_known", "segment_ok")


@dataclass(frozen=True)
class ItemLoadResult:
    """Items split into ``sales``, with ids assigned, and rejected items (``refused``).

    ``inserted`` counts the new sales, and ``deleted`` the existing sales that are now rejected.
    """

    sales: DataFrame
    refused: DataFrame
    inserted: int
    deleted: int


def _with_sale_ids(draft: Draft, sales: DataFrame, new_sale_count: int) -> DataFrame:
    max_sale_id = draft.marks.get(HIGHEST_SALE_ID, 0)
    draft.marks[HIGHEST_SALE_ID] = max_sale_id + new_sale_count
    return fill_keys(sales, "row_no", "sale_id", after=max_sale_id)


def _log_outcomes(inserted: int, reject_counts: dict[str, int]) -> None:
    skipped = reject_counts.pop(NO_ORDER, 0)
    log.info(
        "%d new sales, %d orphans skipped, refused: %s",
        inserted,
        skipped,
        dict(reject_counts),
    )


@contextmanager
def take_in(
    draft: Draft, items: DataFrame, current: CurrentRecords
) -> Iterator[ItemLoadResult]:
    """Validate items once, reserve ids for new sales, and yield a result valid within the block.

    Items already stored as sales must include their ``sale_id``, which is preserved.
    """
    was_sale = F.isnotnull("sale_id") if "sale_id" in items.columns else F.lit(False)
    with Scratch(draft.spark) as scratch:
        validated = scratch.keep(validate_items(items, current))
        outcomes = validated.groupBy("reason", was_sale.alias("was_sale"))
        reject_counts, inserted, deleted = Counter(), 0, 0
        for reason, is_existing, row_count in outcomes.count().collect():
            if reason is None:
                inserted += 0 if is_existing else row_count
            else:
                reject_counts[reason] += row_count
                deleted += row_count if is_existing else 0
        _log_outcomes(inserted, reject_counts)
        sales = _with_sale_ids(draft, accepted_sales(validated), inserted)
        yield ItemLoadResult(sales, refused_items(validated), inserted, deleted)


def broadcast_product_costs(current: CurrentRecords) -> CurrentRecords:
    """Mark the product costs for a broadcast join, unless the products table is too large."""
    return replace(
        current, products=broadcast_if_small(current.products, current.products.count())
    )


def _get_orders_by_chunk(items: DataFrame, current: CurrentRecords) -> DataFrame:
    """Return one row per chunk and referenced order, with its ``items`` and ``sales`` counts."""
    item_counts = items.groupBy("run", "order_id").agg(
        F.count("*").alias("items"), F.count_if(passes(ITEM_RULES)).alias("sound")
    )
    sale_count = F.when(passes(ORDER_RULES), F.col("sound")).otherwise(0)
    return lookup(
        item_counts, orders_with_customers(current), "order_id", how="left"
    ).select(
        "run",
        "order_id",
        *_ORDER_FIELDS,
        *_ORDER_FLAGS,
        "items",
        sale_count.alias("sales"),
    )


def _build_sales_with_ids(
    items: DataFrame, orders: DataFrame, id_offsets: list[int]
) -> DataFrame:
    """Build sales with one partition per chunk, numbered after its offset in ``id_offsets``."""
    valid_items = items.filter(passes(ITEM_RULES))
    valid_orders = orders.filter("sales > 0").select("run", "order_id", *_ORDER_FIELDS)
    valid_items, valid_orders = (
        df.repartitionById(len(id_offsets), "run") for df in (valid_items, valid_orders)
    )
    chunk_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in id_offsets)})[run]"
    )
    row_number = F.row_number().over(Window.partitionBy("run").orderBy("row_no"))
    sales = valid_items.join(valid_orders.hint("shuffle_hash"), ["run", "order_id"])
    return with_date_keys(sales.withColumn("sale_id", chunk_offset + row_number))


def _find_rejected_items(
    items: DataFrame, orders: DataFrame, affected_order_count: int
) -> DataFrame:
    """Return the rejected items, checking only the orders known to contain them."""
    affected_orders = orders.filter("sales < items")
    order_ids = broadcast_if_small(
        affected_orders.select("order_id"), affected_order_count
    )
    candidates = lookup(items, order_ids, "order_id", how="left_semi")
    # An order may have rejected items in one chunk and only valid items in another.
    with_orders = lookup(candidates, affected_orders, "order_id", "run")
    items_to_validate = union_all([with_orders, items.filter("order_id is null")])
    return refused_items(items_to_validate.withColumn("reason", first_failed_rule()))


def append_items(draft: Draft, items: DataFrame, current: CurrentRecords) -> None:
    """Append valid ``items`` to the fact table with new sale ids, and quarantine the rest.

    Items are split by position into chunks (the ``run`` column) and co-partitioned with their
    orders. One task joins, numbers and writes each chunk, so these steps shuffle the items once.
    """
    spark, item_count = draft.spark, items.count()
    num_chunks = task_count(spark, item_count)
    with Scratch(spark) as scratch:
        chunked = with_runs(items, "row_no", item_count // num_chunks + 1, scratch)
        with_costs = items_with_products(chunked, broadcast_product_costs(current))
        orders = scratch.keep(_get_orders_by_chunk(with_costs, current))
        affected_order_count = F.expr("count_if(sales < items) as faulty")
        totals = (
            orders.groupBy("run")
            .agg(*sum_columns("sales"), affected_order_count)
            .collect()
        )
        sale_counts = Counter({row.run: row.sales for row in totals})
        *id_offsets, draft.marks[HIGHEST_SALE_ID] = accumulate(
            (sale_counts[chunk] for chunk in range(num_chunks)),
            initial=draft.marks.get(HIGHEST_SALE_ID, 0),
        )

        def write_sales() -> None:
            draft.append(
                FACT_SALES,
                _build_sales_with_ids(with_costs, orders, id_offsets),
                rebalance=False,
            )

        def write_rejected_items() -> None:
            rejected = _find_rejected_items(
                with_costs, orders, sum(row.faulty for row in totals)
            )
            rejected = scratch.keep(REJECTED_ITEMS.conform(rejected))
            draft.append(REJECTED_ITEMS, rejected)
            _log_outcomes(
                sale_counts.total(), dict(rejected.groupBy("reason").count().collect())
            )

        run_concurrently(spark, write_sales, write_rejected_items)


def store_fact(draft: Draft, items: DataFrame, current: CurrentRecords) -> None:
    """Overwrite the fact table and its quarantine table. Sale ids restart from 1, in item order."""
    draft.clear(FACT_SALES)
    draft.clear(REJECTED_ITEMS)
    draft.marks[HIGHEST_SALE_ID] = 0
    append_items(draft, items, current)


def update_sale_ids(draft: Draft, sales: DataFrame) -> None:
    """Sync the sale id mapping table with all sales in a load, without writing the fact table."""
    existing_ids = draft.read(SALE_IDS).select("row_no", "sale_id")
    with Scratch(draft.spark) as scratch:
        items = scratch.keep(
            sales.select("row_no", "order_item_id").join(existing_ids, "row_no", "left")
        )
        new_sale_count = items.filter("sale_id is null").count()
        draft.replace(SALE_IDS, _with_sale_ids(draft, items, new_sale_count))


def control_totals(fact: DataFrame) -> DataFrame:
    """Return counts and exact sums per day, channel and status, for source reconciliation."""
    keys = ("date_id", "channel_id", "status")
    order_totals = fact.groupBy(*keys, "order_id").agg(
        F.count("*").alias("sale_rows"),
        F.sum("quantity").alias("units_sold"),
        *sum_columns(*MEASURES),
    )
    return order_totals.groupBy(*keys).agg(
        *sum_columns("sale_rows"),
        F.count("*").alias("total_orders"),
        *sum_columns("units_sold", *MEASURES),
    )
