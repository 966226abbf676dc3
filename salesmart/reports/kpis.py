"""The ten KPI reports. All but the status mix cover completed sales only.

Amounts are summed and ranked as exact decimals and cast to double only in the result. Reports that
count orders start from one row per order, so they need no distinct count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.calendar import is_weekend, month_name, year_and_month
from salesmart.functions.channels import channel_name, channel_type
from salesmart.functions.money import rounded_percent, rounded_ratio, sum_columns
from salesmart.plans.mart import Mart
from salesmart.reports.customers import customer_totals

TOP_COUNT = 10


def _cast_amounts_to_double(report: DataFrame) -> DataFrame:
    decimal_columns = (
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    )
    return report.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def _total_orders() -> Column:
    return F.count("*").alias("total_orders")


def _margin_pct() -> Column:
    return rounded_percent("gross_margin", "net_revenue").alias("margin_pct")


def _share_pct(measure: str) -> Column:
    """Return ``measure`` as a percentage of its total over all report rows."""
    return rounded_percent(measure, F.sum(measure).over(Window.partitionBy()))


def revenue_overview(mart: Mart) -> DataFrame:
    """Return one row of total revenue, cost and margin; all null if there are no sales."""
    totals = (
        mart.completed()
        .amounts()
        .agg(*sum_columns("gross_revenue", "net_revenue", "cogs"))
    )
    totals = totals.withColumn("gross_margin", F.col("net_revenue") - F.col("cogs"))
    total_columns = (F.col(name).alias(f"total_{name}") for name in totals.columns)
    return _cast_amounts_to_double(totals.select(*total_columns, _margin_pct()))


def monthly_trend(mart: Mart) -> DataFrame:
    """Return orders, revenue and margin per month.

    By convention, ``avg_order_value`` is the mean per line item, not per order. For order-level
    values, see :func:`salesmart.reports.orders.value_percentiles`.
    """
    orders = mart.completed().orders()
    monthly_totals = orders.groupBy(
        F.trunc("order_date", "month").alias("first_day")
    ).agg(_total_orders(), *sum_columns("net_revenue", "gross_margin", "sale_rows"))
    report = monthly_totals.select(
        *year_and_month("first_day"),
        month_name("first_day").alias("month_name"),
        "total_orders",
        "net_revenue",
        "gross_margin",
        rounded_ratio("net_revenue", "sale_rows").alias("avg_order_value"),
    )
    return _cast_amounts_to_double(report.orderBy("year", "month"))


def channel_revenue(mart: Mart) -> DataFrame:
    """Return orders, revenue and revenue share per channel."""
    orders = mart.completed().orders()
    channel_totals = orders.groupBy("channel_id").agg(
        _total_orders(), *sum_columns("net_revenue")
    )
    report = channel_totals.select(
        channel_name(),
        channel_type(),
        "total_orders",
        "net_revenue",
        _share_pct("net_revenue").alias("revenue_share_pct"),
    )
    return _cast_amounts_to_double(
        report.orderBy(F.desc("net_revenue"), "channel_name")
    )


def top_products(mart: Mart, count: int = TOP_COUNT) -> DataFrame:
    """Return the top products by revenue, grouped by id, not name. Ties go to the lower id."""
    sort_keys = [F.desc("net_revenue"), "product_id"]
    totals = (
        mart.completed().product_totals().withColumnRenamed("quantity", "units_sold")
    )
    top_rows = mart.with_products(totals.orderBy(*sort_keys).limit(count))
    report = top_rows.orderBy(*sort_keys).select(
        "product_name",
        "category",
        "units_sold",
        "net_revenue",
        "gross_margin",
        _margin_pct(),
    )
    return _cast_amounts_to_double(report)


def category_revenue(mart: Mart) -> DataFrame:
    """Return orders, units, revenue and margin per category.

    An order is counted once in each of its categories.
    """
    sales = mart.completed().sales("category")
    category_totals = sales.groupBy("category").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("units_sold"),
        *sum_columns("net_revenue", "gross_margin"),
    )
    report = category_totals.select("*", _margin_pct())
    return _cast_amounts_to_double(report.orderBy(F.desc("net_revenue"), "category"))


def segment_performance(mart: Mart) -> DataFrame:
    """Return buyers, orders and revenue per segment, with null segments as a separate group."""
    orders = mart.completed().orders("segment")
    segment_totals = orders.groupBy("segment").agg(
        F.count_distinct("customer_id").alias("total_customers"),
        _total_orders(),
        *sum_columns("net_revenue"),
    )
    revenue_per_customer = rounded_ratio("net_revenue", "total_customers")
    report = segment_totals.withColumn("revenue_per_customer", revenue_per_customer)
    return _cast_amounts_to_double(report.orderBy(F.desc("net_revenue"), "segment"))


def top_customers(mart: Mart, count: int = TOP_COUNT) -> DataFrame:
    """Return the top customers by lifetime value. Ties go to the lower id."""
    sort_keys = [F.desc("lifetime_value"), "customer_id"]
    top_rows = customer_totals(mart).orderBy(*sort_keys).limit(count)
    report = mart.with_customers(top_rows).select(
        "customer_id",
        "full_name",
        "city",
        "segment",
        "total_orders",
        "lifetime_value",
        "first_purchase",
        "last_purchase",
    )
    return _cast_amounts_to_double(report.orderBy(*sort_keys))


def status_mix(mart: Mart) -> DataFrame:
    """Return the count, share and gross revenue of orders with sales, per status."""
    status_totals = (
        mart.orders()
        .groupBy("status")
        .agg(_total_orders(), F.sum("gross_revenue").alias("gross_revenue_at_risk"))
    )
    report = status_totals.select(
        "status",
        "total_orders",
        _share_pct("total_orders").alias("pct_of_orders"),
        "gross_revenue_at_risk",
    )
    return _cast_amounts_to_double(report.orderBy(F.desc("total_orders"), "status"))


def weekend_weekday(mart: Mart) -> DataFrame:
    """Return orders, revenue and mean revenue per line item for weekends and weekdays."""
    day_type = (
        F.when(is_weekend("order_date"), "Weekend")
        .otherwise("Weekday")
        .alias("day_type")
    )
    orders = mart.completed().orders()
    totals = orders.groupBy(day_type).agg(
        _total_orders(), *sum_columns("net_revenue", "sale_rows")
    )
    report = totals.withColumn(
        "avg_item_revenue", rounded_ratio("net_revenue", "sale_rows")
    )
    return _cast_amounts_to_double(report.drop("sale_rows"))


def yoy_growth(mart: Mart) -> DataFrame:
    """Return yearly revenue and its growth over the most recent prior year with sales."""
    amounts = mart.completed().amounts()
    yearly_totals = amounts.groupBy(F.year("order_date").alias("year")).agg(
        *sum_columns("net_revenue")
    )
    prev_revenue = F.col("prev_year_revenue")
    report = yearly_totals.withColumn(
        "prev_year_revenue", F.lag("net_revenue").over(Window.orderBy("year"))
    ).withColumn(
        "yoy_growth_pct",
        rounded_percent(F.col("net_revenue") - prev_revenue, prev_revenue),
    )
    return _cast_amounts_to_double(report.orderBy("year"))


KPI_REPORTS = (
    revenue_overview,
    monthly_trend,
    channel_revenue,
    top_products,
    category_revenue,
    segment_performance,
    top_customers,
    status_mix,
    weekend_weekday,
    yoy_growth,
)
