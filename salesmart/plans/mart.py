"""The sales data mart interface used by reports and models."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import LINE_MEASURES, LINE_NET, sum_columns
from salesmart.operators.joins import lookup
from salesmart.plans.current import CurrentRecords, current_customers, current_products
from salesmart.plans.dimensions import (
    with_customer_attributes,
    with_product_attributes,
    product_dimension,
)
from salesmart.plans.sales import (
    filter_priced_items,
    get_valid_items,
    get_valid_orders,
    with_measures,
)
from salesmart.sources.landing import Sources

ORDER_COLUMNS = ("order_id", "order_date", "customer_id", "channel_id", "status")
ITEM_COLUMNS = (
    "row_no",
    "order_item_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount",
)
MEASURES = tuple(LINE_MEASURES)
SALE_COLUMNS = (*ORDER_COLUMNS, *ITEM_COLUMNS, "unit_cost", *MEASURES)


def order_totals() -> list[Column]:
    """Return the aggregate expressions that summarize an order's sales."""
    return [F.count("*").alias("sale_rows"), *sum_columns(*MEASURES)]


class Mart(ABC):
    """Sales and their dimensions, whether computed from the sources or read from a warehouse."""

    @abstractmethod
    def completed(self) -> Self:
        """Return this mart filtered to the sales of completed orders."""

    @abstractmethod
    def sales(self, *attributes: str) -> DataFrame:
        """Return one row per sale: ``SALE_COLUMNS`` and the given customer and product attributes."""

    @abstractmethod
    def most_sales(self) -> int:
        """Return a cheaply computed upper bound on the number of sales."""

    @abstractmethod
    def orders(self, *attributes: str) -> DataFrame:
        """Return ``ORDER_COLUMNS``, totals and the given customer attributes per order with sales."""

    def amounts(self) -> DataFrame:
        """Return the :meth:`orders` columns for summing, with multiple rows per order if cheaper."""
        return self.orders()

    @abstractmethod
    def uncosted_sales(self) -> DataFrame:
        """Return ``order_date``, ``product_id``, ``quantity`` and ``net_revenue`` for all sales.

        The result may include items that fail only the product validation rules.
        """

    def product_totals(self, *attributes: str, per: Sequence[Column] = ()) -> DataFrame:
        """Return ``quantity``, revenue, margin and the given attributes per sold product and period.

        Sales are aggregated before the product join, so a hot product never skews the shuffle.
        """
        grouped_sales = self.uncosted_sales().groupBy("product_id", *per)
        totals = grouped_sales.agg(*sum_columns("quantity", "net_revenue"))
        return totals.join(self.products(), "product_id").selectExpr(
            *totals.columns,
            "net_revenue - quantity * unit_cost as gross_margin",
            *attributes
        )

    @abstractmethod
    def with_customers(self, df: DataFrame) -> DataFrame:
        """Add customer dimension attributes to a small DataFrame with unique ``customer_id``."""

    @abstractmethod
    def with_products(self, df: DataFrame) -> DataFrame:
        """Add product dimension attributes to a small DataFrame with unique ``product_id``."""

    @abstractmethod
    def products(self) -> DataFrame:
        """Return the product dimension."""


@dataclass(frozen=True)
class LandedMart(Mart):
    """A mart computed from the landed sources, for querying without a warehouse load.

    It also exposes the ``payment_method`` attribute, which the star schema does not store.
    """

    sources: Sources
    current: CurrentRecords

    @classmethod
    def of(cls, sources: Sources) -> Self:
        return cls(sources, CurrentRecords.of(sources))

    def completed(self) -> Self:
        orders = self.current.orders.filter("completed")
        return replace(self, current=replace(self.current, orders=orders))

    def _with_orders(self, items: DataFrame) -> DataFrame:
        raw_items = self.sources.order_items
        return lookup(
            items,
            get_valid_orders(self.current),
            "order_id",
            sampled=raw_items,
            bounded=True,
        )

    def sales(self, *attributes: str) -> DataFrame:
        sale_items = self._with_orders(
            get_valid_items(self.sources.order_items, self.current)
        )
        return with_measures(sale_items).selectExpr(*SALE_COLUMNS, *attributes)

    def most_sales(self) -> int:
        return self.sources.order_items.count()

    def uncosted_sales(self) -> DataFrame:
        sale_items = self._with_orders(filter_priced_items(self.sources.order_items))
        return sale_items.withColumn("net_revenue", F.expr(LINE_NET))

    def orders(self, *attributes: str) -> DataFrame:
        # Aggregate first, so both sides have one row per order and the join reuses their shuffle.
        items = with_measures(get_valid_items(self.sources.order_items, self.current))
        totals = items.groupBy("order_id").agg(*order_totals())
        orders = totals.hint("merge").join(get_valid_orders(self.current), "order_id")
        return orders.selectExpr(*ORDER_COLUMNS, "sale_rows", *MEASURES, *attributes)

    def with_customers(self, df: DataFrame) -> DataFrame:
        # Join first, so only the matching customers need to be deduplicated.
        joined = df.join(self.sources.customers, "customer_id")
        return with_customer_attributes(current_customers(joined))

    def with_products(self, df: DataFrame) -> DataFrame:
        return with_product_attributes(
            current_products(df.join(self.sources.products, "product_id"))
        )

    def products(self) -> DataFrame:
        return product_dimension(self.current.products)
