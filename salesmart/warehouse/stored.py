"""Read access to a published warehouse."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.domain import COMPLETED
from salesmart.functions.calendar import date_from_key
from salesmart.operators.frames import union_all
from salesmart.operators.joins import lookup
from salesmart.operators.winners import latest
from salesmart.plans.current import CurrentRecords, segment_ok
from salesmart.plans.dimensions import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from salesmart.plans.mart import (
    MEASURES,
    ORDER_COLUMNS,
    SALE_COLUMNS,
    LandedMart,
    Mart,
    order_totals,
)
from salesmart.session import run_concurrently
from salesmart.sources.landing import Sources
from salesmart.storage.ranges import prune_for_join, read_by_ids
from salesmart.storage.store import Snapshot, Store
from salesmart.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    LATEST_STATUS_CHANGES,
    ORDER_HEADERS,
    REJECTED_CUSTOMERS,
    REJECTED_PRODUCTS,
    STAR_TABLES,
    StarTable,
)


class WarehouseNotFoundError(LookupError):
    """Raised when the directory contains no completed warehouse load."""


def require_warehouse(snapshot: Snapshot) -> None:
    missing = [table.name for table in STAR_TABLES if table.name not in snapshot.tables]
    if missing:
        raise WarehouseNotFoundError(
            f"{snapshot.root} has no published {', '.join(missing)}"
        )


def read_star_table(snapshot: Snapshot, table: StarTable) -> DataFrame:
    """Read a star schema table without its metadata columns."""
    return snapshot.read(table).select(*table.model_columns)


def register_views(snapshot: Snapshot) -> None:
    """Register each table in the snapshot as a temporary view of the same name."""
    star_tables = {table.name: table for table in STAR_TABLES}
    for name, table in snapshot.tables.items():
        df = (
            read_star_table(snapshot, star_tables[name])
            if name in star_tables
            else snapshot.read(table)
        )
        df.createOrReplaceTempView(name)


def read_known_customers(snapshot: Snapshot) -> DataFrame:
    """Read the current record of every ingested customer, including rejected ones."""
    customers = union_all(map(snapshot.read, (DIM_CUSTOMER, REJECTED_CUSTOMERS)))
    return customers.withColumn("segment_ok", segment_ok())


def read_known_products(snapshot: Snapshot) -> DataFrame:
    """Read the current record of every ingested product, including rejected ones."""
    return union_all(map(snapshot.read, (DIM_PRODUCT, REJECTED_PRODUCTS)))


def with_merged_status(changes: DataFrame, df: DataFrame) -> DataFrame:
    """Update the status of orders found in ``changes``, read from ``LATEST_STATUS_CHANGES``."""
    latest_statuses = changes.selectExpr("order_id", "status as new_status")
    joined = lookup(df, latest_statuses, "order_id", how="left")
    return joined.withColumn("status", F.coalesce("new_status", "status")).drop(
        "new_status"
    )


def read_parent_records(snapshot: Snapshot, items: DataFrame) -> CurrentRecords:
    """Read the products, orders and customers needed to validate a batch of order items."""
    headers, item_count = run_concurrently(
        snapshot.spark, lambda: read_by_ids(snapshot, ORDER_HEADERS, items), items.count
    )
    orders = latest(headers, "order_id")
    changes = prune_for_join(
        snapshot.read(LATEST_STATUS_CHANGES), items, "order_id", item_count
    )
    return CurrentRecords(
        prune_for_join(
            read_known_customers(snapshot), orders, "customer_id", item_count
        ),
        prune_for_join(read_known_products(snapshot), items, "product_id", item_count),
        with_merged_status(changes, orders),
    )


@dataclass(frozen=True)
class StoredMart(Mart):
    """A snapshot-backed mart that joins a dimension only when its attributes are requested."""

    snapshot: Snapshot
    fact: DataFrame
    order_rows: DataFrame

    @classmethod
    def of(cls, snapshot: Snapshot) -> Self:
        require_warehouse(snapshot)
        fact = snapshot.read(FACT_SALES).withColumn(
            "order_date", date_from_key("date_id")
        )
        return cls(snapshot, fact, fact.groupBy(*ORDER_COLUMNS).agg(*order_totals()))

    def completed(self) -> Self:
        is_completed = F.col("status") == COMPLETED
        return replace(
            self,
            fact=self.fact.filter(is_completed),
            order_rows=self.order_rows.filter(is_completed),
        )

    def _described(self, df: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
        enriched = df
        for table in (DIM_CUSTOMER, DIM_PRODUCT):
            if requested_columns := [
                name for name in attributes if name in table.columns
            ]:
                dimension = self.snapshot.read(table).select(
                    table.key, *requested_columns
                )
                enriched = lookup(enriched, dimension, table.key)
        return enriched.select(*df.columns, *attributes)

    def sales(self, *attributes: str) -> DataFrame:
        return self._described(self.fact.selectExpr(*SALE_COLUMNS), attributes)

    def most_sales(self) -> int:
        return self.fact.count()

    def orders(self, *attributes: str) -> DataFrame:
        return self._described(self.order_rows, attributes)

    def amounts(self) -> DataFrame:
        return self.fact.selectExpr(*ORDER_COLUMNS, "1L as sale_rows", *MEASURES)

    def uncosted_sales(self) -> DataFrame:
        return self.fact

    def with_customers(self, small_df: DataFrame) -> DataFrame:
        return self._described(small_df, CUSTOMER_ATTRIBUTES)

    def with_products(self, small_df: DataFrame) -> DataFrame:
        return self._described(small_df, PRODUCT_ATTRIBUTES)

    def products(self) -> DataFrame:
        return self.snapshot.read(DIM_PRODUCT)


def open_mart(spark: SparkSession, data_dir: str) -> Mart:
    """Open a mart over a directory containing either a published warehouse or landed sources."""
    snapshot = Store(spark, data_dir).snapshot()
    if snapshot.tables:
        return StoredMart.of(snapshot)
    return LandedMart.of(Sources.read(spark, data_dir))
