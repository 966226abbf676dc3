"""Order return probability, predicted from basket, checkout and customer features.

Categories, payment methods and customers have unbounded cardinality, so each is target-encoded with
the return rate of its earlier orders instead of being one-hot encoded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.domain import COMPLETED, RETURNED
from salesmart.functions.money import sum_columns
from salesmart.models.classifier import fit_probability, clipped_log1p
from salesmart.operators.joins import lookup
from salesmart.plans.mart import LandedMart
from salesmart.sources.landing import Sources
from salesmart.storage.scratch import materialize

# Number of pseudo-orders used to smooth a group's return rate towards the overall rate.
_PRIOR_ORDERS = 10

_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "payment_method",
    "channel_id",
    "is_past",
    "returned",
)
_FEATURES = (
    "mean_category_risk",
    "top_category_risk",
    "checkout_risk",
    "customer_risk",
    "log_value",
    "log_lines",
    "log_top_price",
    "top_discount",
)


def _with_risk(
    df: DataFrame, group_key: Column, risk_col: str, overall_rate: float
) -> DataFrame:
    """Add the leave-one-out log-odds of a return, computed from the past rows of each group."""
    is_past = F.col("is_past")
    is_past_return = F.col("is_past") & F.col("returned")
    keyed = df.withColumn("_group", group_key)
    group_stats = keyed.filter(is_past).groupBy("_group")
    group_stats = group_stats.agg(
        F.count("*").alias("_orders"), F.count_if(is_past_return).alias("_returns")
    )
    orders = F.coalesce("_orders", F.lit(0)) - is_past.cast("int") + _PRIOR_ORDERS
    returns = (
        F.coalesce("_returns", F.lit(0))
        - is_past_return.cast("int")
        + _PRIOR_ORDERS * overall_rate
    )
    log_odds = F.log(returns / (orders - returns))
    return lookup(keyed, group_stats, "_group", how="left").select(
        *df.columns, log_odds.alias(risk_col)
    )


def _aggregate_order_categories(sources: Sources, cutoff: date) -> DataFrame:
    """Return one row per category of each completed or returned order."""
    sales = LandedMart.of(sources).sales("category", "payment_method")
    flags = {
        "is_past": F.col("order_date") < cutoff,
        "returned": F.col("status") == RETURNED,
    }
    return (
        sales.filter(F.col("status").isin(COMPLETED, RETURNED))
        .withColumns(flags)
        .groupBy(*_ORDER_COLUMNS, "category")
        .agg(
            F.count("*").alias("lines"),
            *sum_columns("net_revenue"),
            F.max("unit_price").alias("top_price"),
            F.max("discount").alias("top_discount"),
        )
    )


def _build_order_features(sources: Sources, cutoff: date) -> DataFrame:
    order_categories = materialize(_aggregate_order_categories(sources, cutoff))
    overall_rate = (
        order_categories.filter("is_past")
        .selectExpr("(count_if(returned) + 1) / (count(*) + 2)")
        .first()[0]
    )
    baskets = (
        _with_risk(order_categories, F.col("category"), "risk", overall_rate)
        .groupBy(*_ORDER_COLUMNS)
        .agg(
            F.expr("sum(risk * lines) / sum(lines)").alias("mean_category_risk"),
            F.max("risk").alias("top_category_risk"),
            clipped_log1p(F.sum("net_revenue")).alias("log_value"),
            clipped_log1p(F.sum("lines")).alias("log_lines"),
            clipped_log1p(F.max("top_price")).alias("log_top_price"),
            F.least(F.max("top_discount"), F.lit(1))
            .cast("double")
            .alias("top_discount"),
        )
    )
    checkout_key = F.struct("channel_id", "payment_method")
    orders = _with_risk(
        materialize(baskets), checkout_key, "checkout_risk", overall_rate
    )
    return _with_risk(orders, F.col("customer_id"), "customer_risk", overall_rate)


def score_return_risk(sources: Sources, cutoff: date) -> DataFrame:
    """Train on the orders before ``cutoff`` and predict the return probability of later ones.

    Only completed and returned orders with sales are included. A later order's outcome is passed
    through as ``returned``, but is not used in any feature.
    """
    orders = materialize(_build_order_features(sources, cutoff))
    probability = fit_probability(orders.filter("is_past"), _FEATURES, "returned")
    return orders.filter("not is_past").select(
        "order_id", "returned", probability.alias("return_probability")
    )
