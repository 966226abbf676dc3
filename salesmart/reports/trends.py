"""Time series reports on completed sales. Window functions run on daily or monthly aggregates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import year_and_month
from salesmart.functions.channels import channel_name
from salesmart.functions.money import percent, ratio, sum_columns, total
from salesmart.operators.calendar_fill import fill_days
from salesmart.plans.mart import Mart


def _daily_channel_revenue(mart: Mart) -> DataFrame:
    daily = (
        mart.completed()
        .amounts()
        .groupBy("channel_id", "order_date")
        .agg(*sum_columns("net_revenue"))
    )
    labeled = daily.select(
        channel_name(), F.col("order_date").alias("full_date"), "net_revenue"
    )
    return fill_days(labeled, "full_date", ["channel_name"])


def rolling_totals(mart: Mart) -> DataFrame:
    """Return daily revenue per channel with rolling 7-day, 28-day and year-to-date totals."""
    channel_window = Window.partitionBy("channel_name").orderBy("full_date")
    ytd_window = Window.partitionBy("channel_name", F.year("full_date")).orderBy(
        "full_date"
    )
    revenue = F.sum("net_revenue")
    return _daily_channel_revenue(mart).withColumns(
        {
            "net_7d": revenue.over(channel_window.rowsBetween(-6, 0)),
            "net_28d": revenue.over(channel_window.rowsBetween(-27, 0)),
            "net_ytd": revenue.over(ytd_window),
        }
    )


def detect_revenue_anomalies(
    mart: Mart, weeks: int = 8, z_threshold: float = 3.0
) -> DataFrame:
    """Return the days on which a channel's revenue is an outlier for that weekday.

    An outlier is more than ``z_threshold`` sample standard deviations from the weekday's mean over
    the preceding ``weeks`` weeks. Days without sales count as 0, so outages are detected too.
    """
    weekday_window = (
        Window.partitionBy("channel_name", F.weekday("full_date"))
        .orderBy("full_date")
        .rowsBetween(-weeks, -1)
    )
    revenue = F.col("net_revenue").cast("double")
    with_baseline = _daily_channel_revenue(mart).withColumns(
        {
            "earlier_weeks": F.count("*").over(weekday_window),
            "expected": ratio(F.sum("net_revenue").over(weekday_window), F.lit(weeks)),
            "spread": F.stddev_samp(revenue).over(weekday_window),
        }
    )
    scored = with_baseline.withColumn(
        "z_score", ratio(revenue - F.col("expected"), "spread")
    )
    is_anomaly = (F.col("earlier_weeks") == weeks) & (F.abs("z_score") > z_threshold)
    return scored.filter(is_anomaly).drop("earlier_weeks")


def category_growth(mart: Mart) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth."""
    sales = mart.completed().sales("category")
    monthly = sales.groupBy("category", *year_and_month("order_date")).agg(
        *sum_columns("net_revenue")
    )
    category_window = Window.partitionBy("category").orderBy(
        F.col("year") * 12 + F.col("month")
    )

    def lag_revenue(months: int) -> Column:
        return F.first("net_revenue").over(
            category_window.rangeBetween(-months, -months)
        )

    def growth_pct(base_col: str) -> Column:
        return percent(F.col("net_revenue") - F.col(base_col), base_col)

    return monthly.withColumns(
        {"prev_month_revenue": lag_revenue(1), "prev_year_revenue": lag_revenue(12)}
    ).select(
        "*",
        growth_pct("prev_month_revenue").alias("mom_growth_pct"),
        growth_pct("prev_year_revenue").alias("yoy_growth_pct"),
    )


def restatement(before: Mart, after: Mart, cutoff: date) -> DataFrame:
    """Compare monthly revenue and orders between two marts, for orders before ``cutoff``."""
    orders_before = before.completed().orders().withColumn("is_after", F.lit(False))
    orders_after = after.completed().orders().withColumn("is_after", F.lit(True))
    is_after = F.col("is_after")
    net = F.col("net_revenue")
    orders = (
        orders_before.unionByName(orders_after)
        .filter(F.col("order_date") < cutoff)
        .groupBy(*year_and_month("order_date"), "order_id")
        .agg(
            F.sum(F.when(~is_after, net)).alias("was"),
            F.sum(F.when(is_after, net)).alias("now"),
        )
    )
    return orders.groupBy("year", "month").agg(
        total("was").alias("net_before"),
        total("now").alias("net_after"),
        (total("now") - total("was")).alias("net_change"),
        F.count_if(F.isnull("was")).alias("orders_gained"),
        F.count_if(F.isnull("now")).alias("orders_lost"),
    )
