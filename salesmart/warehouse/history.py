"""Effective-dated customer and product history, which the SCD Type 1 dimensions do not retain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.as_of import as_of
from salesmart.operators.winners import latest


def customer_versions(customers: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per period in which a customer's city and segment were unchanged.

    Only a customer's latest row per day is used, which bounds each window partition by the number
    of days. A version is valid from its load date (inclusive) to ``valid_to`` (exclusive).
    """
    daily = latest(customers, "customer_id", "load_date")
    window = Window.partitionBy("customer_id").orderBy("load_date")
    tracked_columns = F.struct("city", "segment")
    is_new_version = ~F.lag(tracked_columns).over(window).eqNullSafe(tracked_columns)
    version_starts = daily.withColumn("opens_version", is_new_version).filter(
        "opens_version"
    )
    versions = version_starts.select(
        "customer_id",
        F.row_number().over(window).alias("version_no"),
        "city",
        "segment",
        F.col("load_date").alias("valid_from"),
        F.lead("load_date").over(window).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.isnull("valid_to"))


def join_as_of_order_date(
    daily: DataFrame, source: DataFrame, key: str, column: str, alias: str
) -> DataFrame:
    """Add ``alias``: the source column as of ``order_date``, falling back to its earliest value.

    ``daily`` has one row per key and order date. The latest source row per key and day is used.
    """
    history = latest(source, key, "load_date").selectExpr(
        key, "load_date as order_date", f"{column} as {alias}"
    )
    return as_of(daily, history, key, "order_date", alias)
