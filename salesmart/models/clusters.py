"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.models.classifier import clipped_log1p
from salesmart.plans.mart import Mart
from salesmart.reports.customers import customer_profiles
from salesmart.session import run_concurrently
from salesmart.storage.scratch import Scratch

CLUSTER_FEATURES = ("recency_days", "total_orders", "lifetime_value")

# Centroids are fitted on a fine grid weighted by customer count, so the cost of the many k-means
# iterations is independent of the number of customers. The final iterations use the full data.
_CELLS_PER_STDDEV = 16
_EXACT_PASSES = 3

# A single run may waste a centroid on an outlier such as the walk-in account, so keep the best run.
_NUM_INITIALIZATIONS = 3


def _standardize_features(customers: DataFrame) -> list[Column]:
    """Log-transform and standardise the features, dropping those with zero variance."""
    logs = [clipped_log1p(feature) for feature in CLUSTER_FEATURES]
    moments = customers.agg(
        *(F.struct(F.avg(log), F.stddev_pop(log)) for log in logs)
    ).first()
    return [
        (log - mean) / stddev
        for log, (mean, stddev) in zip(logs, moments, strict=True)
        if stddev
    ]


def _fit_kmeans(
    customers: DataFrame, features: list[Column], num_clusters: int
) -> KMeansModel:
    spark = customers.sparkSession
    cells = customers.groupBy(
        *(F.floor(feature * _CELLS_PER_STDDEV) for feature in features)
    ).agg(
        array_to_vector(F.array(*map(F.avg, features))).alias("features"),
        F.count("*").alias("customers"),
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01, weightCol="customers")
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    with Scratch(spark) as scratch:
        cells = scratch.keep(cells.select("features", "customers"))
        models = run_concurrently(
            spark, *(partial(kmeans.fit, cells) for kmeans in estimators)
        )
    return min(models, key=lambda model: model.summary.trainingCost)


def _nearest_cluster(feature_cols: list[str], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum(
                (F.col(name) - value) ** 2
                for name, value in zip(feature_cols, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    return (
        (F.array_position(distances, F.array_min(distances)) - 1)
        .cast("int")
        .alias("cluster")
    )


def cluster_customers(mart: Mart, num_clusters: int = 5) -> DataFrame:
    """Return each buyer's RFM features and cluster, fitted on the standardised log features."""
    customers = customer_profiles(mart).select("customer_id", *CLUSTER_FEATURES)
    features = _standardize_features(customers)
    if not features:
        return customers.withColumn("cluster", F.lit(0))
    model = _fit_kmeans(customers, features, num_clusters)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    feature_cols = [f"axis_{i}" for i in range(len(features))]
    points = customers.withColumns(dict(zip(feature_cols, features, strict=True)))
    for _ in range(_EXACT_PASSES):
        for cluster, *mean in (
            points.groupBy(_nearest_cluster(feature_cols, centroids))
            .avg(*feature_cols)
            .collect()
        ):
            centroids[cluster] = mean
    return points.select(*customers.columns, _nearest_cluster(feature_cols, centroids))
