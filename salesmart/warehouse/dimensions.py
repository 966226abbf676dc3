"""Load dimension tables by full refresh or incremental merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.domain import CHANNEL_NAMES
from salesmart.operators.winners import earliest
from salesmart.plans import dimensions
from salesmart.plans.current import current_customers, current_orders, segment_ok
from salesmart.session import run_concurrently
from salesmart.storage.merge import insert_missing, upsert
from salesmart.storage.scratch import Scratch
from salesmart.storage.store import Draft
from salesmart.warehouse.constraints import enforce_constraints
from salesmart.warehouse.schema import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    REJECTED_CUSTOMER_UPDATES,
    REJECTED_CUSTOMERS,
    REJECTED_PRODUCTS,
)


def store_dates(draft: Draft, orders: DataFrame) -> None:
    """Overwrite the date dimension with the dates of the given order rows."""
    draft.replace(DIM_DATE, dimensions.date_dimension(orders))


def add_dates(draft: Draft, orders: DataFrame) -> None:
    """Insert any missing order dates into the date dimension."""
    insert_missing(draft, DIM_DATE, DIM_DATE.key, dimensions.date_dimension(orders))


def store_customers(draft: Draft, customers: DataFrame) -> None:
    """Overwrite the customer dimension and its quarantine table from the current customers."""
    with Scratch(draft.spark) as scratch:
        materialized = scratch.keep(customers)
        run_concurrently(
            draft.spark,
            lambda: draft.replace(
                DIM_CUSTOMER, dimensions.customer_dimension(materialized)
            ),
            lambda: draft.replace(
                REJECTED_CUSTOMERS, dimensions.refused_customers(materialized)
            ),
        )


def store_products(draft: Draft, products: DataFrame) -> None:
    """Overwrite the product dimension and its quarantine table from the current products."""
    run_concurrently(
        draft.spark,
        lambda: draft.replace(DIM_PRODUCT, dimensions.product_dimension(products)),
        lambda: draft.replace(REJECTED_PRODUCTS, dimensions.refused_products(products)),
    )


def seed_channels(draft: Draft) -> None:
    """Insert missing channels by name, then raise if the table violates its constraints."""
    insert_missing(
        draft, DIM_CHANNEL, "channel_name", dimensions.channel_dimension(draft.spark)
    )
    enforce_constraints(draft, [DIM_CHANNEL])


def channel_usage(channels: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each channel with its count of current orders and how many defaulted to it."""
    has_known_channel = F.coalesce(F.col("channel").isin(*CHANNEL_NAMES), F.lit(False))
    counts = (
        current_orders(orders.withColumn("defaulted", ~has_known_channel))
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if("defaulted").alias("defaulted_orders"),
        )
    )
    return channels.join(counts, "channel_id", "left").fillna(0)


def upsert_customers(draft: Draft, updates: DataFrame) -> None:
    """Upsert incoming customer rows into the dimension.

    Rows with an invalid segment are quarantined first, so they never supersede a valid row. The
    latest remaining row for each id then overwrites the entire stored row.
    """
    accepted = dimensions.customer_dimension(
        current_customers(updates.filter(segment_ok()))
    )
    rejected = dimensions.refused_customers(
        updates.withColumn("segment_ok", segment_ok())
    )
    run_concurrently(
        draft.spark,
        lambda: upsert(draft, DIM_CUSTOMER, DIM_CUSTOMER.key, accepted),
        lambda: upsert(draft, REJECTED_CUSTOMER_UPDATES, "row_no", rejected),
    )


def customer_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of the merged customer dimension as inserted, updated or unchanged."""
    attributes = F.struct(*dimensions.CUSTOMER_ATTRIBUTES)
    previous_attributes = F.col("earlier")
    action = (
        F.when(previous_attributes.isNull(), "inserted")
        .when(previous_attributes.eqNullSafe(attributes), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select("customer_id", attributes.alias("earlier")), "customer_id", "left"
    )
    return joined.select(*DIM_CUSTOMER.model_columns, action.alias("action"))


def insert_missing_products(draft: Draft, incoming: DataFrame) -> None:
    """For each product not yet stored, insert the earliest incoming row that has a cost."""
    deduplicated = earliest(dimensions.product_dimension(incoming), "product_id")
    insert_missing(draft, DIM_PRODUCT, DIM_PRODUCT.key, deduplicated)


def product_insertions(
    before: DataFrame, after: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the loaded product dimension with an inserted flag and ignored input row counts."""
    incoming_counts = (
        dimensions.product_dimension(incoming).groupBy("product_id").count()
    )
    existing_ids = before.select("product_id", F.lit(True).alias("was_stored"))
    is_inserted = F.col("was_stored").isNull()
    return (
        after.join(existing_ids, "product_id", "left")
        .join(incoming_counts, "product_id", "left")
        .select(
            "product_id",
            "row_no",
            *DIM_PRODUCT.model_columns[1:],
            is_inserted.alias("inserted"),
            (F.coalesce("count", F.lit(0)) - is_inserted.cast("int")).alias(
                "ignored_rows"
            ),
        )
    )
