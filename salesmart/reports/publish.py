"""Publish the ten KPI reports as one consistent snapshot."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import ratio
from salesmart.operators.frames import union_all
from salesmart.reports.kpis import (
    KPI_REPORTS,
    category_revenue,
    revenue_overview,
    yoy_growth,
)
from salesmart.session import run_concurrently
from salesmart.storage.scratch import Scratch
from salesmart.storage.store import Snapshot, Store
from salesmart.warehouse.stored import StoredMart


def _category_with_highest(measure: Column) -> Column:
    return F.min(F.when(measure.isNotNull(), F.struct(-measure, "category")))[
        "category"
    ]


def _build_headlines(
    overview: DataFrame, growth: DataFrame, categories: DataFrame
) -> DataFrame:
    # Scale the four-decimal amounts to exact integers so that equal rates compare as equal.
    margin_rate = ratio("round(gross_margin * 10000)", "round(net_revenue * 10000)")
    metrics = union_all(
        [
            overview.select("total_net_revenue", "margin_pct"),
            growth.agg(F.max_by("yoy_growth_pct", "year").alias("yoy_growth_pct")),
            categories.agg(
                _category_with_highest(F.col("net_revenue")).alias("top_category"),
                _category_with_highest(margin_rate).alias("top_margin_category"),
            ),
        ]
    )
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))


def publish_kpis(warehouse: Snapshot, store: Store) -> DataFrame:
    """Overwrite the store with the ten reports and ``headlines``, and return ``headlines``."""
    mart = StoredMart.of(warehouse)
    with store.update(from_empty=True) as draft, Scratch(store.spark) as scratch:
        # Six reports count orders, so materialize the order rows to shuffle the fact table once.
        mart = replace(mart, order_rows=scratch.keep(mart.order_rows))
        writes = (
            partial(draft.save, report.__name__, report(mart)) for report in KPI_REPORTS
        )
        written = dict(
            zip(KPI_REPORTS, run_concurrently(store.spark, *writes), strict=True)
        )
        sources = (
            written[report]
            for report in (revenue_overview, yoy_growth, category_revenue)
        )
        return draft.save("headlines", _build_headlines(*sources))
