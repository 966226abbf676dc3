"""The current record of each customer, product and order: the row with the highest ``row_no``.

String predicates are evaluated before deduplication, so a plan that needs only their results
shuffles booleans and numbers instead of strings.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.domain import COMPLETED, SEGMENTS
from salesmart.functions.channels import channel_id
from salesmart.operators.winners import latest
from salesmart.sources.landing import Sources

# Deduplicates by the given key column, keeping the latest row.
RowSelector = Callable[[DataFrame, str], DataFrame]


def segment_ok() -> Column:
    """Return whether a customer's segment is null or one of the allowed values."""
    return F.expr(f"segment is null or segment in {SEGMENTS}")


def with_order_flags(orders: DataFrame) -> DataFrame:
    """Add ``channel_id`` and ``completed`` to order rows."""
    is_completed = F.expr(f"status = '{COMPLETED}'")
    return orders.withColumns({"channel_id": channel_id(), "completed": is_completed})


def current_customers(customers: DataFrame, pick: RowSelector = latest) -> DataFrame:
    return pick(customers.withColumn("segment_ok", segment_ok()), "customer_id")


def current_products(products: DataFrame, pick: RowSelector = latest) -> DataFrame:
    return pick(products, "product_id")


def current_orders(orders: DataFrame, pick: RowSelector = latest) -> DataFrame:
    return pick(with_order_flags(orders), "order_id")


@dataclass(frozen=True)
class CurrentRecords:
    """Reference data for validating order items: one row per id, including rejected rows."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    @classmethod
    def of(cls, sources: Sources, pick: RowSelector = latest) -> Self:
        return cls(
            current_customers(sources.customers, pick),
            current_products(sources.products, pick),
            current_orders(sources.orders, pick),
        )
