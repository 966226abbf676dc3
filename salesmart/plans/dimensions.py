"""The date, channel, customer and product dimensions.

Rejected customers and products are excluded, with no fallback to an earlier version. Strings keep
their whitespace and case, but nulls in required string columns become empty strings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.domain import CHANNELS
from salesmart.functions.calendar import date_id, is_weekend, month_name, weekday_name
from salesmart.operators.frames import constant_rows

CUSTOMER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "full_name",
    "email",
    "city",
    "segment",
)
PRODUCT_ATTRIBUTES = ("product_name", "category", "supplier")


def date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per distinct date across all order rows. Weeks follow ISO 8601."""
    order_date = F.col("order_date")
    dates = orders.select(order_date).filter(order_date.isNotNull()).distinct()
    return dates.select(
        date_id(order_date).alias("date_id"),
        order_date.alias("full_date"),
        F.dayofmonth(order_date).alias("day"),
        F.month(order_date).alias("month"),
        month_name(order_date).alias("month_name"),
        F.quarter(order_date).alias("quarter"),
        F.year(order_date).alias("year"),
        F.weekofyear(order_date).alias("week_of_year"),
        weekday_name(order_date).alias("day_of_week"),
        is_weekend(order_date).alias("is_weekend"),
    )


def channel_dimension(spark: SparkSession) -> DataFrame:
    return constant_rows(spark, (channel._asdict() for channel in CHANNELS))


def with_customer_attributes(customers: DataFrame) -> DataFrame:
    """Replace null first and last names with empty strings and add ``full_name``."""
    filled = customers.fillna("", ["first_name", "last_name"])
    return filled.withColumn("full_name", F.concat_ws(" ", "first_name", "last_name"))


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the customer dimension from current customers with an allowed segment."""
    valid_customers = with_customer_attributes(customers.filter("segment_ok"))
    return valid_customers.select("customer_id", *CUSTOMER_ATTRIBUTES, "row_no")


def refused_customers(customers: DataFrame) -> DataFrame:
    return customers.filter("not segment_ok").withColumn("reason", F.lit("bad_segment"))


def with_product_attributes(products: DataFrame) -> DataFrame:
    """Replace null product names and categories with empty strings."""
    return products.fillna("", ["product_name", "category"])


def product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension from current products with a cost, even if zero or negative."""
    valid_products = with_product_attributes(products.filter("unit_cost is not null"))
    return valid_products.select(
        "product_id", *PRODUCT_ATTRIBUTES, "unit_cost", "row_no"
    )


def refused_products(products: DataFrame) -> DataFrame:
    return products.filter("unit_cost is null").withColumn("reason", F.lit("no_cost"))
