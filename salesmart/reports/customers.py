"""Reports on customer purchasing behaviour, based on completed sales.

A walk-in account may hold a large share of all orders. To limit this skew, orders are aggregated
by day or month before any per-customer window, so the date range bounds the partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import year_and_month
from salesmart.functions.channels import channel_name
from salesmart.functions.money import ratio, sum_columns, total
from salesmart.operators.calendar_fill import fill_days
from salesmart.operators.frames import explode_rows
from salesmart.operators.ordered import with_previous
from salesmart.operators.quantiles import with_quantile_scores
from salesmart.plans.mart import Mart
from salesmart.storage.scratch import materialize
from salesmart.warehouse.history import join_as_of_order_date

# The lookback window, in days, of each active customer count column.
ACTIVITY_WINDOW_DAYS = {"buyers": 1, "active_30d": 30, "active_365d": 365}


def customer_totals(mart: Mart) -> DataFrame:
    """Return each buyer's order count, lifetime value, and first and last purchase dates."""
    orders = mart.completed().orders()
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("net_revenue").alias("lifetime_value"),
        F.min("order_date").alias("first_purchase"),
        F.max("order_date").alias("last_purchase"),
    )


def customer_profiles(mart: Mart) -> DataFrame:
    """Return :func:`customer_totals` with ``recency_days`` as of the latest sale date overall."""
    customers = materialize(customer_totals(mart))
    as_of_date = customers.agg(F.max("last_purchase")).first()[0]
    return customers.withColumn(
        "recency_days", F.datediff(F.lit(as_of_date), "last_purchase")
    )


def rfm_scores(mart: Mart) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value by quintile, from 1 to 5 (best)."""
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "value_score": F.col("lifetime_value"),
    }
    return with_quantile_scores(customer_profiles(mart), measures, levels=5)


def cohorts(mart: Mart) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    amounts = mart.completed().amounts()
    customer_months = amounts.groupBy(
        "customer_id", F.trunc("order_date", "month").alias("month")
    ).agg(*sum_columns("net_revenue"))
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"), *sum_columns("net_revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        ratio("active_customers", cohort_size).alias("retention"),
        "net_revenue",
        ratio(F.sum("net_revenue").over(cohort_window), cohort_size).alias(
            "cumulative_net_per_customer"
        ),
    )


def first_and_repeat_orders(mart: Mart) -> DataFrame:
    """Split order counts and revenue per month and channel into first and repeat orders."""
    orders = mart.completed().orders()
    monthly_totals = orders.groupBy(
        "customer_id", *year_and_month("order_date"), "channel_id"
    ).agg(
        F.count("*").alias("orders"),
        F.sum("net_revenue").alias("net"),
        F.min(F.struct("order_date", "order_id", "net_revenue")).alias("earliest"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("earliest")
    )
    has_first_order = F.col("position") == 1
    first_orders = F.count_if(has_first_order)
    first_net = total("earliest.net_revenue", where=has_first_order)
    return (
        monthly_totals.withColumn("position", row_number)
        .groupBy("year", "month", channel_name())
        .agg(
            first_orders.alias("first_orders"),
            (F.sum("orders") - first_orders).alias("repeat_orders"),
            first_net.alias("first_net"),
            (total("net") - first_net).alias("repeat_net"),
        )
    )


def _purchase_days(mart: Mart, *attributes: str) -> DataFrame:
    """Return each customer's purchase dates with the ``gap`` in days to the next (null if none)."""
    orders = mart.completed().orders(*attributes)
    purchase_dates = orders.select("customer_id", "order_date", *attributes).distinct()
    next_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return purchase_dates.withColumn("gap", F.datediff(next_date, "order_date"))


def purchase_gaps(mart: Mart) -> DataFrame:
    """Summarize the days between a customer's consecutive purchase dates, per segment."""
    gap, frequency = F.col("gap"), F.col("times")
    is_first = (
        F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date"))
        == 1
    )
    histogram = (
        _purchase_days(mart, "segment")
        .withColumn("is_first", is_first)
        .groupBy("segment", "gap")
        .agg(F.count("gap").alias("times"), F.count_if("is_first").alias("customers"))
    )
    segment_window = Window.partitionBy("segment")
    reaches_median = F.sum(frequency).over(segment_window.orderBy(gap)) * 2 >= F.sum(
        frequency
    ).over(segment_window)

    def sum_where(condition: Column, count_column: str) -> Column:
        return F.sum(F.when(condition, F.col(count_column)).otherwise(0))

    return (
        histogram.withColumn("past_half", reaches_median)
        .groupBy("segment")
        .agg(
            F.sum("customers").alias("total_customers"),
            sum_where(gap.isNotNull(), "customers").alias("repeat_customers"),
            F.sum(frequency).alias("gap_count"),
            ratio(F.sum(gap * frequency), F.sum(frequency)).alias("mean_gap_days"),
            F.min(F.when(F.col("past_half"), gap)).alias("median_gap_days"),
            ratio(sum_where(gap <= 30, "times"), F.sum(frequency)).alias(
                "share_within_30"
            ),
        )
    )


def active_customers(mart: Mart) -> DataFrame:
    """Compute exact daily active customer counts for each window in ``ACTIVITY_WINDOW_DAYS``.

    A purchase starts an activity interval that ends when the window expires or the customer buys
    again. A customer's intervals never overlap, so the counts are running sums of start and end
    events.
    """
    order_date = F.col("order_date")
    customer_count = F.col("count")
    grouped_purchases = _purchase_days(mart).groupBy(
        order_date,
        F.least("gap", F.lit(max(ACTIVITY_WINDOW_DAYS.values()))).alias("gap"),
    )
    zero_deltas = dict.fromkeys(ACTIVITY_WINDOW_DAYS, 0)
    start_event = {
        "full_date": order_date,
        **dict.fromkeys(ACTIVITY_WINDOW_DAYS, customer_count),
    }
    end_events = (
        {
            "full_date": F.date_add(order_date, F.least("gap", F.lit(days))),
            **zero_deltas,
            name: -customer_count,
        }
        for name, days in ACTIVITY_WINDOW_DAYS.items()
    )
    events = grouped_purchases.count().select(explode_rows([start_event, *end_events]))
    daily_deltas = fill_days(
        events.groupBy("full_date").agg(*sum_columns(*ACTIVITY_WINDOW_DAYS)),
        "full_date",
    )
    counts = daily_deltas.withColumns(
        {
            name: F.sum(name).over(Window.orderBy("full_date"))
            for name in ACTIVITY_WINDOW_DAYS
        }
    )
    in_sales_range = F.max("buyers").over(Window.orderBy(F.desc("full_date"))) > 0
    return (
        counts.withColumn("in_range", in_sales_range)
        .filter("in_range")
        .drop("in_range")
    )


def channel_moves(mart: Mart) -> DataFrame:
    """Count channel transitions between each customer's consecutive orders."""
    orders = mart.completed().orders()
    orders = orders.select("customer_id", "order_date", "order_id", channel_name())
    transitions = (
        with_previous(
            orders, "channel_name", ["order_date", "order_id"], group="customer_id"
        )
        .withColumn("from_channel", F.explode("previous"))
        .groupBy("from_channel", F.col("channel_name").alias("to_channel"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("customer_id").alias("total_customers"),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_channel"))
    return transitions.withColumn("share", ratio("transitions", outgoing_total))


def segment_transitions(mart: Mart, customer_history: DataFrame) -> DataFrame:
    """Aggregate yearly revenue by customer segment as of the order date and by current segment."""
    orders = mart.completed().orders("segment")
    daily = orders.groupBy(
        "customer_id", F.col("segment").alias("segment_now"), "order_date"
    ).agg(F.count("*").alias("total_orders"), *sum_columns("net_revenue"))
    return (
        join_as_of_order_date(
            daily, customer_history, "customer_id", "segment", "segment_then"
        )
        .groupBy(F.year("order_date").alias("year"), "segment_then", "segment_now")
        .agg(
            F.count_distinct("customer_id").alias("total_customers"),
            *sum_columns("total_orders", "net_revenue"),
        )
    )
