"""Model training and scoring jobs.

Jobs with held-out data publish their predictions together with a one-row metrics table, to the
store at ``output_dir`` or by default to the session's checkpoint directory. Metrics are also logged.
"""

import logging
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.models import recommendations
from salesmart.models.classifier import classifier_quality
from salesmart.models.clusters import cluster_customers
from salesmart.models.demand import forecast_demand, forecast_errors
from salesmart.models.repeat_purchase import score_repeat_purchase
from salesmart.models.return_risk import score_return_risk
from salesmart.sources.landing import Sources
from salesmart.storage.store import Store
from salesmart.warehouse.stored import open_mart

log = logging.getLogger(__name__)


def _publish(
    store: Store,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    with store.update() as draft:
        saved_predictions = draft.save(name, predictions)
        metrics = draft.save(f"{name}_quality", evaluate(saved_predictions))
    log.info("%s: %s", name, metrics.first().asDict())
    return saved_predictions


def return_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Train on landed orders before ``cutoff`` and predict which later orders will be returned."""
    scored = score_return_risk(Sources.read(spark, data_dir), cutoff)
    evaluate = partial(
        classifier_quality, probability="return_probability", label="returned"
    )
    return _publish(Store(spark, output_dir), "return_risk", scored, evaluate)


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 7, 1),
    horizon_days: int = 184,
) -> DataFrame:
    """Predict who will buy again within ``horizon_days`` from ``cutoff``, to identify churn risk."""
    scored = score_repeat_purchase(
        open_mart(spark, data_dir), cutoff, timedelta(horizon_days)
    )
    evaluate = partial(
        classifier_quality, probability="buy_probability", label="bought_again"
    )
    return _publish(Store(spark, output_dir), "repeat_purchase", scored, evaluate)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return cluster_customers(open_mart(spark, data_dir))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 7, 1),
    passes: int = 3,
) -> DataFrame:
    """Recommend five new products per customer and compare hits with a best-seller baseline."""
    purchases = recommendations.get_purchases(open_mart(spark, data_dir), cutoff)
    recommended, best_sellers = recommendations.recommend(purchases, passes=passes)
    evaluate = partial(
        recommendations.hit_counts, best_sellers=best_sellers, bought=purchases
    )
    return _publish(Store(spark, output_dir), "recommendations", recommended, evaluate)


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 11, 4),
) -> DataFrame:
    """Forecast units per category for the eight weeks from ``cutoff``, for inventory planning."""
    forecasts = forecast_demand(open_mart(spark, data_dir), cutoff)
    return _publish(
        Store(spark, output_dir), "demand_forecast", forecasts, forecast_errors
    )
