"""Denormalize the star schema into one wide table, for reporting tools that cannot join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import is_weekend
from salesmart.functions.channels import channel_name, channel_type
from salesmart.plans.dimensions import PRODUCT_ATTRIBUTES
from salesmart.plans.mart import Mart

_CUSTOMER_ATTRIBUTES = ("full_name", "city", "segment")


def flat_sales(mart: Mart) -> DataFrame:
    """Return sales of every status with their date, channel, customer and product attributes."""
    return mart.sales(*_CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES).select(
        "row_no",
        "order_id",
        "status",
        F.col("order_date").alias("full_date"),
        is_weekend("order_date").alias("is_weekend"),
        channel_name(),
        channel_type(),
        "customer_id",
        *_CUSTOMER_ATTRIBUTES,
        "product_id",
        *PRODUCT_ATTRIBUTES,
        "quantity",
        "net_revenue",
        "gross_margin",
    )
