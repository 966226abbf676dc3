"""Forecast weekly units per category as its recent level times the shop-wide seasonal lift.

The level is a trimmed mean over ``LEVEL_WEEKS``, excluding the highest and lowest week. A week's
lift is the median, across prior years, of the same week's units divided by the preceding level.
Both are therefore robust to a single outlier week, such as one with a bulk order.
"""

from collections import Counter
from datetime import date
from statistics import fmean, median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import ratio
from salesmart.plans.mart import Mart
from salesmart.storage.scratch import materialize

LEVEL_WEEKS = 8
_WEEKS_PER_YEAR = 52


def _compute_seasonal_lifts(weekly_totals: Counter, weeks: int) -> list[float]:
    """Compute the lift for each week from week 0 onward, using historical shop-wide units."""
    yearly_lifts = []
    for origin in range(
        -_WEEKS_PER_YEAR, min(weekly_totals, default=0), -_WEEKS_PER_YEAR
    ):
        prior_units = sorted(
            weekly_totals[week] for week in range(origin - LEVEL_WEEKS, origin)
        )
        if prior_units[0] > 0:
            yearly_lifts.append(
                [
                    weekly_totals[origin + offset] / fmean(prior_units[1:-1])
                    for offset in range(weeks)
                ]
            )
    return [median(lifts) for lifts in zip(*yearly_lifts, strict=True)] or [1.0] * weeks


def _weekly_units_sql(weeks: range) -> str:
    return ", ".join(f"sum(if(week = {week}, units, 0))" for week in weeks)


def forecast_demand(mart: Mart, start: date, weeks: int = 8) -> DataFrame:
    """Return forecast, flat baseline and actual units per category for ``weeks`` from ``start``.

    Only completed sales before ``start`` are used for training. Without a prior year of history,
    the forecast equals the level.
    """
    if not 0 < weeks <= _WEEKS_PER_YEAR:
        raise ValueError(f"weeks must lie between 1 and {_WEEKS_PER_YEAR}")
    week = F.floor(F.datediff("order_date", F.lit(start)) / 7).alias("week")
    sales = mart.completed().sales("category")
    weekly = materialize(
        sales.groupBy("category", week).agg(F.sum("quantity").alias("units"))
    )

    # Safe to collect: the shop-wide history has only one row per calendar week.
    weekly_totals = Counter(
        dict(weekly.filter("week < 0").groupBy("week").sum("units").collect())
    )
    lifts = F.posexplode(F.lit(_compute_seasonal_lifts(weekly_totals, weeks))).alias(
        "ahead", "lift"
    )

    recent_units_sql = _weekly_units_sql(range(-LEVEL_WEEKS, 0))
    category_stats = weekly.groupBy("category").agg(
        F.min("week").alias("first_week"),
        F.expr(f"sum(if(week between -{LEVEL_WEEKS} and -1, units, 0))").alias(
            "recent"
        ),
        F.expr(f"greatest({recent_units_sql}) + least({recent_units_sql})").alias(
            "extremes"
        ),
        F.expr(f"array({_weekly_units_sql(range(weeks))})").alias("actual"),
    )
    horizon = category_stats.filter("first_week < 0").select("*", lifts)
    return horizon.selectExpr(
        "category",
        f"date_add(date '{start}', 7 * ahead) as week_start",
        "actual[ahead] as actual_units",
        f"recent / {LEVEL_WEEKS} as baseline_units",
        f"greatest((recent - extremes) / {LEVEL_WEEKS - 2} * lift, 0) as forecast_units",
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with actual units and the total absolute errors of forecast and baseline."""
    errors = forecasts.selectExpr(
        "sum(actual_units) as actual_units",
        "sum(abs(forecast_units - actual_units)) as forecast_error",
        "sum(abs(baseline_units - actual_units)) as baseline_error",
    )
    return errors.withColumn("error_ratio", ratio("forecast_error", "baseline_error"))
