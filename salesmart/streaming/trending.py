"""Rank the most ordered products over a sliding seven-day window of load dates.

Totals are stored per product and day, a seventh of the state a sliding window aggregation would
need. Each batch re-ranks only the windows that overlap its dates, so open windows are published
too and late rows are never dropped.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.calendar import month_id
from salesmart.functions.money import sum_columns
from salesmart.operators.sizing import task_count
from salesmart.operators.winners import top_per_group
from salesmart.storage.store import Draft, Store, Table
from salesmart.streaming.sink import store_sink

WINDOW_DAYS = 7
TOP_COUNT = 5

_TOTALS = {"product_id": "bigint", "units": "bigint", "item_rows": "bigint"}
DAILY_UNITS = Table(
    "daily_units",
    {"load_date": "date", **_TOTALS, "month_id": "int"},
    partition_by="month_id",
)
TRENDING_PRODUCTS = Table(
    "trending_products", {"window_end": "date", "product_rank": "int", **_TOTALS}
)

_WINDOW_OFFSET = timedelta(days=WINDOW_DAYS - 1)


def _rank_windows(
    daily_totals: DataFrame, min_window_end: date, max_window_end: date
) -> DataFrame:
    month_range = (
        month_id(F.lit(day))
        for day in (min_window_end - _WINDOW_OFFSET, max_window_end)
    )
    totals_in_range = daily_totals.filter(F.col("month_id").between(*month_range))
    num_partitions = task_count(
        daily_totals.sparkSession, totals_in_range.count() * WINDOW_DAYS
    )
    window_totals = (
        # There is about one row per product per day. Shuffle before the explode multiplies them.
        totals_in_range.repartition(num_partitions, "product_id")
        .withColumn("ahead", F.explode(F.lit(list(range(WINDOW_DAYS)))))
        .withColumn("window_end", F.date_add("load_date", "ahead"))
        .filter(F.col("window_end").between(min_window_end, max_window_end))
        .groupBy("window_end", "product_id")
        .agg(*sum_columns("units", "item_rows"))
    )
    order_by = [F.desc("units"), "product_id"]
    return top_per_group(
        window_totals, ["window_end"], order_by, TOP_COUNT, rank="product_rank"
    )


def _apply_batch(draft: Draft, items: DataFrame) -> None:
    first_day, last_day = items.agg(F.min("load_date"), F.max("load_date")).first()
    if first_day is None:
        return
    daily_totals = items.groupBy("load_date", "product_id").agg(
        F.sum("quantity").alias("units"), F.count("*").alias("item_rows")
    )
    draft.append(
        DAILY_UNITS, daily_totals.withColumn("month_id", month_id("load_date"))
    )
    window_end_range = (first_day, last_day + _WINDOW_OFFSET)
    unaffected = draft.read(TRENDING_PRODUCTS).filter(
        ~F.col("window_end").between(*window_end_range)
    )
    reranked = _rank_windows(draft.read(DAILY_UNITS), *window_end_range)
    draft.replace(TRENDING_PRODUCTS, unaffected.unionByName(reranked))


def track_trending_products(items: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``TRENDING_PRODUCTS``: the top products by units for the week ending on each day."""
    valid_items = items.filter("product_id is not null and quantity > 0")
    return store_sink(
        valid_items.select("load_date", "product_id", "quantity"), store, _apply_batch
    )
