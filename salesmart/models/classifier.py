"""Logistic regression training and evaluation, shared by the binary classifiers."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import ratio
from salesmart.operators.ordered import running_totals


def clipped_log1p(value: Column | str) -> Column:
    """Return ln(1 + value), clipping negative values to 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def fit_probability(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression; return P(``label``) as an expression over numeric ``features``.

    Falls back to the smoothed positive rate if the training data is empty or has only one class.
    """
    num_rows, positives = train_df.agg(F.count("*"), F.count_if(label)).first()
    if positives in (0, num_rows):
        return F.lit((positives + 1) / (num_rows + 2))
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    # With so few features, Newton's method needs a few passes where gradient descent needs dozens.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-2, tol=1e-2).fit(
        examples.select("features", F.col(label).cast("double").alias("label"))
    )
    feature_weights = zip(model.coefficients.tolist(), features, strict=True)
    log_odds = sum(
        (weight * F.col(name) for weight, name in feature_weights),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-log_odds))


def classifier_quality(scored: DataFrame, probability: str, label: str) -> DataFrame:
    """Return one row with the scored row count, actual and predicted positive rates, and ROC AUC."""
    score_counts = scored.groupBy(F.col(probability).alias("level")).agg(
        F.count_if(label).alias("positives"),
        F.count_if(~F.col(label)).alias("negatives"),
        F.sum(probability).alias("expected"),
    )
    score_counts = running_totals(score_counts, ["negatives"], ["level"])
    negatives_below = F.col("negatives_before") + F.col("negatives") / 2
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return score_counts.withColumn("wins", F.col("positives") * negatives_below).agg(
        F.coalesce(positives + negatives, F.lit(0)).alias("scored_rows"),
        ratio(positives, positives + negatives).alias("actual_share"),
        ratio(F.sum("expected"), positives + negatives).alias("predicted_share"),
        ratio(F.sum("wins"), positives.cast("double") * negatives).alias("roc_area"),
    )
