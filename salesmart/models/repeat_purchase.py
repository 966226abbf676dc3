"""Repeat purchase probability, predicted from a customer's purchase recency and frequency."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.models.classifier import fit_probability, clipped_log1p
from salesmart.plans.mart import Mart
from salesmart.storage.scratch import materialize

_RECENT_DAYS = (90, 180, 365)


def _build_customer_snapshots(
    mart: Mart, snapshot_dates: list[date], horizon: timedelta
) -> DataFrame:
    """Aggregate each customer's orders before each snapshot date, labelled ``bought_again``."""
    age_days = F.datediff("as_of", "order_date")
    is_past = age_days > 0
    return (
        mart.completed()
        .orders()
        .withColumn("as_of", F.explode(F.lit(snapshot_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            F.count_if(is_past).alias("past_orders"),
            F.min(F.when(is_past, F.col("order_date"))).alias("first_purchase"),
            F.max(F.when(is_past, F.col("order_date"))).alias("last_purchase"),
            *(
                F.count_if(is_past & (age_days <= lookback)).alias(f"orders_{lookback}")
                for lookback in _RECENT_DAYS
            ),
            F.bool_or(~is_past & (-age_days < horizon.days)).alias("bought_again"),
        )
        .filter("past_orders > 0")
    )


def score_repeat_purchase(mart: Mart, cutoff: date, horizon: timedelta) -> DataFrame:
    """Predict the probability of a sale within ``horizon`` for each buyer before ``cutoff``.

    The model trains on snapshots from one horizon earlier, labelled by purchases up to the cutoff.
    The outcome after the cutoff is returned as ``bought_again``, but never used for training.
    """
    training_cutoff = cutoff - horizon
    features = {
        "log_recency": clipped_log1p(F.datediff("as_of", "last_purchase")),
        "log_tenure": clipped_log1p(F.datediff("as_of", "first_purchase")),
        "log_orders": clipped_log1p("past_orders"),
        "log_missed_orders": clipped_log1p(
            F.col("past_orders")
            * F.datediff("as_of", "last_purchase")
            / F.datediff("as_of", "first_purchase")
        ),
        **{
            f"log_orders_{lookback}": clipped_log1p(f"orders_{lookback}")
            for lookback in _RECENT_DAYS
        },
    }
    snapshots = materialize(
        _build_customer_snapshots(mart, [training_cutoff, cutoff], horizon)
    ).withColumns(features)
    training = snapshots.filter(F.col("as_of") == training_cutoff)
    probability = fit_probability(training, list(features), "bought_again")
    return snapshots.filter(F.col("as_of") == cutoff).select(
        "customer_id",
        "past_orders",
        "last_purchase",
        "bought_again",
        probability.alias("buy_probability"),
    )
