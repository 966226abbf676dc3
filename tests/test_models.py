"""Model tests on held-out sales, with evaluation metrics computed independently of the library."""

import copy
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from salesmart.models import jobs
from salesmart.models.clusters import CLUSTER_FEATURES
from salesmart.sources.layouts import ORDERS
from salesmart.storage.store import Store
from tests.compare import assert_rows, select
from tests.shops import Shop, build_messy_shop

pytestmark = pytest.mark.side_by_side

_MIDYEAR_DATE = "2024-07-01"
_PURCHASES_QUERY = "SELECT customer_id, product_id FROM completed_sales"


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def read_quality_metrics(store: Store, model_name: str):
    snapshot = store.snapshot()
    return snapshot.read(snapshot.tables[f"{model_name}_quality"]).first()


def with_statuses_swapped(shop: Shop, cutoff_date: str) -> Shop:
    """Copy the shop, swapping completed and returned statuses on or after the cutoff date."""
    swapped = Shop()
    swapped.rows = copy.deepcopy(shop.rows)
    status_map = {"completed": "returned", "returned": "completed"}
    for order in swapped.of(ORDERS):
        if order["order_date"] and str(order["order_date"]) >= cutoff_date:
            order["status"] = status_map.get(order["status"], order["status"])
    return swapped


def assert_valid_recommendations(rows: list, data_dir: str) -> dict[int, set[int]]:
    """Check ranks, scores and eligibility; return each customer's pre-cutoff purchase history."""
    history = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for customer, product in select(
        data_dir, f"{_PURCHASES_QUERY} WHERE order_date < '{_MIDYEAR_DATE}'"
    ):
        history[customer].add(product)
    candidates = set().union(*history.values())
    for row in sorted(rows):
        recs_by_customer[row.customer_id].append(row)
    assert set(recs_by_customer) <= set(history)
    for customer, products in history.items():
        recs, expected_count = recs_by_customer[customer], min(
            5, len(candidates) - len(products)
        )
        assert [row.product_rank for row in recs] == list(range(1, expected_count + 1))
        assert (
            len(({row.product_id for row in recs} & candidates) - products)
            == expected_count
        )
        assert recs == sorted(recs, key=lambda row: -row.score)
    return history


def test_return_risk_meets_auc_threshold_on_holdout(spark, medium_dir, store):
    scored_pdf = jobs.return_risk_model(spark, medium_dir, store.root).toPandas()

    auc = roc_area(scored_pdf.return_probability, scored_pdf.returned)
    assert auc >= 0.68
    assert (
        abs(scored_pdf.return_probability.mean() - scored_pdf.returned.mean()) <= 0.05
    )
    assert read_quality_metrics(store, "return_risk").roc_area == pytest.approx(auc)


def test_return_risk_scores_all_holdout_orders_without_label_leakage(
    spark, messy_dir, tmp_path
):
    swapped_dir = with_statuses_swapped(build_messy_shop(seed=1), "2024-01-01").land(
        tmp_path
    )

    scored_df = jobs.return_risk_model(spark, messy_dir)
    swapped_df = jobs.return_risk_model(spark, swapped_dir)

    holdout_sql = """
        SELECT DISTINCT order_id, status = 'returned' FROM sales
        WHERE status IN ('completed', 'returned') AND order_date >= '2024-01-01'
    """
    assert_rows(
        scored_df.select("order_id", "returned").collect(),
        select(messy_dir, holdout_sql),
    )
    assert_rows(
        scored_df.drop("returned").collect(), swapped_df.drop("returned").collect()
    )
    assert all(0 < row.return_probability < 1 for row in scored_df.collect())


def test_repeat_purchase_meets_auc_threshold_on_holdout(spark, medium_dir, store):
    scored_pdf = jobs.repeat_purchase_model(spark, medium_dir, store.root).toPandas()

    auc = roc_area(scored_pdf.buy_probability, scored_pdf.bought_again)
    assert auc >= 0.78
    assert read_quality_metrics(store, "repeat_purchase").roc_area == pytest.approx(auc)


def test_repeat_purchase_scores_all_prior_buyers_without_data_leakage(
    spark, messy_dir, tmp_path
):
    swapped_dir = with_statuses_swapped(build_messy_shop(seed=1), _MIDYEAR_DATE).land(
        tmp_path
    )

    scored_df = jobs.repeat_purchase_model(spark, messy_dir)
    swapped_df = jobs.repeat_purchase_model(spark, swapped_dir)

    prior_buyers_sql = f"""
        SELECT customer_id,
            count(DISTINCT order_id) FILTER (order_date < '{_MIDYEAR_DATE}') AS past_orders,
            max(order_date) FILTER (order_date < '{_MIDYEAR_DATE}'),
            bool_or(order_date BETWEEN '{_MIDYEAR_DATE}' AND '2024-12-31')
        FROM completed_sales GROUP BY customer_id HAVING past_orders > 0
    """
    assert_rows(
        scored_df.drop("buy_probability").collect(), select(messy_dir, prior_buyers_sql)
    )
    assert_rows(
        scored_df.drop("bought_again").collect(),
        swapped_df.drop("bought_again").collect(),
    )
    assert all(0 <= row.buy_probability <= 1 for row in scored_df.collect())


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_clusters_are_compact_and_converged(spark, request, folder):
    customers_pdf = jobs.customer_clusters(
        spark, request.getfixturevalue(folder)
    ).toPandas()

    log_features = np.log1p(
        customers_pdf[list(CLUSTER_FEATURES)].astype(float).clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers_pdf.cluster).mean()
    sq_dists = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_dists.argmin(axis=1) == customers_pdf.cluster).mean() >= 0.95
    assert (
        sq_dists[customers_pdf.index, customers_pdf.cluster].sum()
        <= (points**2).sum().sum() / 3
    )


def test_every_buyer_has_a_cluster_and_correct_features(spark, messy_dir):
    buyers_sql = """
        SELECT customer_id, max(max(order_date)) OVER () - max(order_date),
            count(DISTINCT order_id), sum(net)
        FROM completed_sales GROUP BY customer_id
    """
    clustered_df = jobs.customer_clusters(spark, messy_dir).where(
        "cluster between 0 and 4"
    )
    assert_rows(clustered_df.drop("cluster").collect(), select(messy_dir, buyers_sql))


def test_recommendations_beat_best_seller_baseline(spark, large_dir, store):
    rows = jobs.product_recommendations(spark, large_dir, store.root).collect()

    history = assert_valid_recommendations(rows, large_dir)
    holdout = set(
        select(large_dir, f"{_PURCHASES_QUERY} WHERE order_date >= '{_MIDYEAR_DATE}'")
    )
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_seller_hits = sum(
        (customer, product) in holdout
        for customer, products in history.items()
        for product in [
            p for p in best_sellers[: len(products) + 5] if p not in products
        ][:5]
    )
    hits = sum((row.customer_id, row.product_id) in holdout for row in rows)
    assert hits > best_seller_hits
    assert read_quality_metrics(store, "recommendations") == (
        len(rows),
        hits,
        best_seller_hits,
    )


def test_recommendations_fill_top_k_from_eligible_products_without_data_leakage(
    spark, messy_dir, tmp_path
):
    swapped_dir = with_statuses_swapped(build_messy_shop(seed=1), _MIDYEAR_DATE).land(
        tmp_path
    )

    rows = jobs.product_recommendations(spark, messy_dir).collect()

    assert_valid_recommendations(rows, messy_dir)
    assert_rows(rows, jobs.product_recommendations(spark, swapped_dir).collect())


def test_demand_forecast_beats_flat_baseline(spark, large_dir, store):
    forecast_pdf = jobs.category_demand_forecast(
        spark, large_dir, store.root
    ).toPandas()

    forecast_error = (
        (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    )
    baseline_error = (
        (forecast_pdf.baseline_units - forecast_pdf.actual_units).abs().sum()
    )
    assert forecast_error <= 0.85 * baseline_error
    metrics = read_quality_metrics(store, "demand_forecast")
    assert metrics[1:3] == pytest.approx((forecast_error, baseline_error))


def test_demand_forecast_covers_all_categories_without_data_leakage(
    spark, messy_dir, tmp_path
):
    swapped_dir = with_statuses_swapped(build_messy_shop(seed=1), "2024-11-04").land(
        tmp_path
    )

    weekly_df = jobs.category_demand_forecast(spark, messy_dir)
    swapped_df = jobs.category_demand_forecast(spark, swapped_dir)

    expected_sql = """
        SELECT category, week,
            coalesce(sum(quantity) FILTER (order_date - week BETWEEN 0 AND 6), 0),
            coalesce(sum(quantity) FILTER (order_date BETWEEN '2024-09-09' AND '2024-11-03'), 0) / 8
        FROM completed_sales, (SELECT DATE '2024-11-04' + 7 * range::INT AS week FROM range(8))
        GROUP BY category, week HAVING min(order_date) < '2024-11-04'
    """
    valid_df = weekly_df.where("forecast_units >= 0 and forecast_units < double('inf')")
    assert_rows(
        valid_df.drop("forecast_units").collect(), select(messy_dir, expected_sql)
    )
    assert_rows(
        weekly_df.drop("actual_units").collect(),
        swapped_df.drop("actual_units").collect(),
    )


def test_demand_forecast_captures_yearly_seasonality_and_ignores_outliers(
    spark, tmp_path
):
    shop = Shop()
    shop.customer(1)
    shop.product(1)
    for week in range(-60, 0):
        shop.order(week, day=date(2024, 11, 4) + timedelta(weeks=week))
        shop.item(week, quantity=30 if week == -49 else 10 if week < -30 else 20)
    for outlier_week in (-55, -2):
        shop.item(outlier_week, quantity=5000)

    weekly_df = jobs.category_demand_forecast(spark, shop.land(tmp_path)).orderBy(
        "week_start"
    )

    assert [row.forecast_units for row in weekly_df.collect()] == [
        20,
        20,
        20,
        60,
        20,
        20,
        20,
        20,
    ]


@pytest.mark.parametrize(
    ("job", "tiny_rows"),
    [
        (jobs.return_risk_model, 1),
        (jobs.repeat_purchase_model, 2),
        (jobs.customer_clusters, 3),
        (jobs.product_recommendations, 1),
        (jobs.category_demand_forecast, 24),
    ],
)
def test_models_handle_tiny_and_empty_datasets(
    spark, tiny_dir, empty_dir, job, tiny_rows
):
    assert job(spark, tiny_dir).dropna().count() == tiny_rows
    assert job(spark, empty_dir).count() == 0
