"""Jobs that produce one report each.

``data_dir`` is the landing directory or a published warehouse; jobs that require the raw landed
rows say so. Jobs that persist their result write to the store at ``output_dir``, which defaults
to the session's checkpoint directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.mart import LandedMart
from salesmart.reports import customers, estimates, kpis, orders, products, trends
from salesmart.reports.cube import summary_cube
from salesmart.reports.publish import publish_kpis
from salesmart.reports.views import VIEW_SUMMARY_SQL, register_warehouse_views
from salesmart.sources.landing import Sources, read_source
from salesmart.sources.layouts import ORDER_ITEMS
from salesmart.storage.store import Store
from salesmart.warehouse.refresh import published_or_refreshed
from salesmart.warehouse.stored import open_mart


def kpi_revenue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total gross revenue, net revenue, cost of goods and margin of completed sales."""
    return kpis.revenue_overview(open_mart(spark, data_dir))


def kpi_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue, margin and mean line value per month."""
    return kpis.monthly_trend(open_mart(spark, data_dir))


def kpi_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and revenue share per channel."""
    return kpis.channel_revenue(open_mart(spark, data_dir))


def kpi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return kpis.top_products(open_mart(spark, data_dir))


def kpi_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, revenue and margin per product category."""
    return kpis.category_revenue(open_mart(spark, data_dir))


def kpi_segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers, orders, revenue and revenue per buyer for each customer segment."""
    return kpis.segment_performance(open_mart(spark, data_dir))


def kpi_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by lifetime value, with their first and last purchase dates."""
    return kpis.top_customers(open_mart(spark, data_dir))


def kpi_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders and the gross revenue for each order status."""
    return kpis.status_mix(open_mart(spark, data_dir))


def kpi_weekend_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday sales."""
    return kpis.weekend_weekday(open_mart(spark, data_dir))


def kpi_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue and year-over-year growth."""
    return kpis.yoy_growth(open_mart(spark, data_dir))


def kpi_report_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse if needed, publish its ten KPIs and return the headline metrics."""
    store = Store(spark, output_dir)
    return publish_kpis(published_or_refreshed(store, data_dir), store.beside("kpis"))


def warehouse_sql_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: str | None = None,
) -> DataFrame:
    """Build the warehouse if needed, register it and its ten KPIs as SQL views, and run a query.

    If ``query`` is omitted, return the row count and revenue of each KPI view.
    """
    register_warehouse_views(published_or_refreshed(Store(spark, output_dir), data_dir))
    return spark.sql(query or VIEW_SUMMARY_SQL)


def sales_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store totals for every combination of year, channel, category and segment."""
    return Store(spark, output_dir).save(
        "sales_cube", summary_cube(open_mart(spark, data_dir))
    )


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per channel, with trailing and year-to-date totals."""
    return trends.rolling_totals(open_mart(spark, data_dir))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages and promotions as outliers against the same weekday in the prior 8 weeks."""
    return trends.detect_revenue_anomalies(open_mart(spark, data_dir))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly revenue with month-over-month and year-over-year growth."""
    return trends.category_growth(open_mart(spark, data_dir))


def revenue_restatement(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Report how rows landed since ``cutoff`` changed the monthly revenue reported at that date."""
    sources = Sources.read(spark, data_dir)
    mart_at_cutoff = LandedMart.of(sources.delivered(before=cutoff))
    return trends.restatement(mart_at_cutoff, LandedMart.of(sources), cutoff)


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each category and month."""
    return products.top_products_by_category(open_mart(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: A is the first 80 %, B the next 15 %, C the rest."""
    return products.abc_classes(open_mart(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returns and cancellations per product, with the return rate of its category."""
    return products.return_rates(open_mart(spark, data_dir))


def discount_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, discount amount, margin and losses per category and discount level."""
    return products.discount_levels(open_mart(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers within each year by the gross margin of their products."""
    return products.supplier_ranking(open_mart(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's yearly revenue change into volume, price and product range effects."""
    return products.revenue_bridge(open_mart(spark, data_dir))


def margin_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare margin at current cost and at the cost as of the order date, using landed rows."""
    sources = Sources.read(spark, data_dir)
    return products.recosted_margins(LandedMart.of(sources), sources.products)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's lifetime value and recency, frequency and monetary (RFM) scores."""
    return customers.rfm_scores(open_mart(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue over time for each monthly cohort of new customers."""
    return customers.cohorts(open_mart(spark, data_dir))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first and repeat purchases per month and channel."""
    return customers.first_and_repeat_orders(open_mart(spark, data_dir))


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between purchases for each customer segment."""
    return customers.purchase_gaps(open_mart(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers for each day and its trailing 30-day and 365-day windows."""
    return customers.active_customers(open_mart(spark, data_dir))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count channel transitions between each customer's consecutive orders."""
    return customers.channel_moves(open_mart(spark, data_dir))


def segment_migration_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by segment as of the order date and by current segment, using landed rows."""
    sources = Sources.read(spark, data_dir)
    return customers.segment_transitions(LandedMart.of(sources), sources.customers)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, returns and cancellations of landed orders per payment method and channel."""
    return orders.payment_mix(LandedMart.of(Sources.read(spark, data_dir)))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact mean, median and upper percentiles of order value per year and channel."""
    return orders.value_percentiles(open_mart(spark, data_dir))


def order_audit_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a deterministic 2 % sample of landed orders per channel and status, with items."""
    store = Store(spark, output_dir)
    orders.draw_audit_sample(store, Sources.read(spark, data_dir))
    return orders.audit_sample_listing(store.snapshot())


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct buyers and orders per period."""
    sketches = estimates.monthly_sketches(open_mart(spark, data_dir))
    return estimates.estimate_distinct_counts(
        Store(spark, output_dir).save("monthly_sketches", sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per customer segment with a single-pass sketch."""
    return estimates.order_value_quantiles(open_mart(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 0.5 % of the landed item rows."""
    return estimates.heavy_hitter_products(read_source(spark, data_dir, ORDER_ITEMS))
