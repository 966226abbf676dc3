"""Reload selected month partitions of the fact table to apply corrections between refreshes."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.domain import COMPLETED
from salesmart.functions.calendar import month_id, split_month_id
from salesmart.functions.money import total
from salesmart.operators.joins import lookup
from salesmart.plans.current import CurrentRecords
from salesmart.plans.dimensions import customer_dimension, product_dimension
from salesmart.session import run_concurrently
from salesmart.sources.landing import Sources
from salesmart.storage.merge import insert_missing
from salesmart.storage.scratch import Scratch
from salesmart.storage.store import Draft, Store
from salesmart.warehouse.dimensions import add_dates
from salesmart.warehouse.fact import ItemLoadResult, take_in
from salesmart.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    LATEST_STATUS_CHANGES,
    ORDER_HEADERS,
    REJECTED_ITEMS,
)
from salesmart.warehouse.stored import require_warehouse, with_merged_status


def _insert_missing_parents(draft: Draft, current: CurrentRecords) -> None:
    customers = customer_dimension(current.customers)
    products = product_dimension(current.products)
    run_concurrently(
        draft.spark,
        lambda: add_dates(draft, current.orders),
        lambda: draft.append(ORDER_HEADERS, current.orders),
        lambda: insert_missing(draft, DIM_CUSTOMER, DIM_CUSTOMER.key, customers),
        lambda: insert_missing(draft, DIM_PRODUCT, DIM_PRODUCT.key, products),
    )


def _replace_rejected_items(draft: Draft, result: ItemLoadResult) -> None:
    processed = result.sales.select("row_no").union(result.refused.select("row_no"))
    unaffected = draft.read(REJECTED_ITEMS).join(processed, "row_no", "left_anti")
    draft.replace(
        REJECTED_ITEMS, unaffected.unionByName(REJECTED_ITEMS.conform(result.refused))
    )


def reload_months(store: Store, sources: Sources, months: Collection[int]) -> None:
    """Overwrite the fact partitions for ``months`` (YYYYMM) with the current source data.

    A partition may become empty. Other partitions are neither read nor rewritten, so an order whose
    date moved into or out of these months is duplicated or missing until it is fully reloaded.
    Retained sales keep their ids, and only missing rows are inserted into the dimensions.
    """
    current = CurrentRecords.of(sources)
    with store.update() as draft, Scratch(store.spark) as scratch:
        require_warehouse(draft)
        orders = scratch.keep(
            current.orders.filter(month_id("order_date").isin(*months))
        )
        current = replace(
            current,
            orders=with_merged_status(draft.read(LATEST_STATUS_CHANGES), orders),
        )
        items = lookup(
            sources.order_items, orders.select("order_id"), "order_id", how="left_semi"
        )
        existing_ids = draft.read(FACT_SALES, months).select("row_no", "sale_id")
        with take_in(
            draft, items.join(existing_ids, "row_no", "left"), current
        ) as result:
            run_concurrently(
                store.spark,
                lambda: _insert_missing_parents(draft, current),
                lambda: draft.replace_partitions(FACT_SALES, result.sales, months),
                lambda: _replace_rejected_items(draft, result),
            )


def month_totals(fact: DataFrame, reloaded_months: Collection[int]) -> DataFrame:
    """Return control totals for each stored month, flagging the reloaded months."""
    totals = fact.groupBy("month_id").agg(
        F.count("*").alias("sale_rows"),
        F.count_distinct("order_id").alias("total_orders"),
        total("net_revenue", where=F.col("status") == COMPLETED).alias("completed_net"),
    )
    return totals.select(
        *split_month_id(),
        F.col("month_id").isin(*reloaded_months).alias("reloaded"),
        "sale_rows",
        "total_orders",
        "completed_net",
    )
