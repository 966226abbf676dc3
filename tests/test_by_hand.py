"""Every report and quality check on a few rows whose results are worked out by hand.

The rows hold ties, nulls and zero divisors. Code generation is on here, as it is in production.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal

import pytest

from salesmart.catalog import get_all_jobs
from tests.compare import assert_rows
from tests.shops import Shop

SATURDAY = date(2023, 12, 30)
SUNDAY = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)
LOAD_DATE = date(2023, 6, 2)
LARGE_AMOUNT = Decimal("9309299999990.6907")


def turn_of_the_year() -> Shop:
    """Five completed sales worth 20, 20, 36, 0 and 0, a late return and a cancellation."""
    shop = Shop()
    shop.customer(1, segment="Online")
    shop.customer(1, load_date=NEW_YEAR)
    shop.customer(2, segment=None)
    shop.customer(3, segment="Wholesale")
    shop.product(1, unit_cost="3")
    shop.product(1, load_date=NEW_YEAR)
    shop.product(2, supplier="Bolt")
    shop.product(3, category=None, unit_cost="2", supplier=None)
    shop.product(4, category="Toys")
    shop.order(1, 1, SATURDAY)
    shop.order(2, 1, NEW_YEAR, channel="store")
    shop.order(3, 1, NEW_YEAR, channel=None)
    shop.order(4, 2, SUNDAY)
    shop.order(5, 3, SUNDAY)
    shop.order(5, 3, SUNDAY, "returned", payment_method=None, load_date="2024-08-01")
    shop.order(6, 3, NEW_YEAR, "cancelled")
    shop.item(1, 1, 2)
    shop.item(1, 2, 2, discount=None)
    shop.item(2, 1, 3, "24", "0.5")
    shop.item(3, 3, price="0")
    shop.item(4, 3, price="0")
    shop.item(5, 2)
    shop.item(6, 4)
    return shop


def faults() -> Shop:
    """One or two of every fault, in rows numbered from 1."""
    shop = Shop()
    rows = [
        shop.customer(1, segment="VIP"),
        shop.customer(1),
        shop.customer(2, " ", None, segment="VIP"),
        shop.product(1),
        shop.product(1),
        shop.product(2, category="", unit_cost=None),
        shop.order(1, order_total="20.02"),
        shop.order(2, 2, status="Completed", channel="phone", order_total="9.98"),
        shop.order(3, None, None, channel=None, order_total="5"),
        shop.order(4, load_date="2023-06-20"),
        shop.order(5),
        shop.item(1, subtotal="10.01"),
        shop.item(1, subtotal="10.02", order_item_id=1),
        shop.item(2, subtotal="10"),
        shop.item(3, 9, None),
        shop.item(5, 2),
        shop.item(None, price=None),
        shop.item(77, 1, 2, subtotal="20"),
        shop.item(5, 1, 1, "12", None, subtotal="12"),
    ]
    for number, row in enumerate(rows, start=1):
        row["row_no"] = number
    return shop


def nine_mondays() -> Shop:
    """Two channels jump on the last Monday; only one has varied before."""
    shop = Shop()
    shop.customer(1)
    shop.product(1)
    series = ((0, "online", [9, 11] * 4 + [20]), (9, "store", [10] * 8 + [50]))
    for first, channel, prices in series:
        for week, price in enumerate(prices):
            shop.order(
                first + week, 1, NEW_YEAR + timedelta(weeks=week), channel=channel
            )
            shop.item(first + week, price=price)
    return shop


def one_huge_order() -> Shop:
    shop = Shop()
    shop.customer(1)
    shop.product(1)
    shop.order(1)
    shop.item(1, 1, 1001, "9999999999.99", "0.07")
    return shop


def star_of_baskets() -> Shop:
    """Product 1 is bought once with 2 and once with 3, while 4 stays alone."""
    shop = Shop()
    for order_id, products in enumerate([(1, 2, 2), (1, 3, None), (4,), (3, 4)]):
        shop.order(order_id, status="returned" if order_id == 3 else "completed")
        for product_id in products:
            shop.item(order_id, product_id)
    return shop


EXPECTED_REPORT_ROWS = {
    "category_monthly_growth": [
        ("Home", 2023, 12, 40, None, None, None, None),
        ("Home", 2024, 1, 36, 40, None, -10.0, None),
        ("", 2023, 12, 0, None, None, None, None),
        ("", 2024, 1, 0, 0, None, None, None),
    ],
    "category_top_products": [
        (2023, 12, "Home", 1, 1, 2, 20, 50.0),
        (2023, 12, "Home", 2, 2, 2, 20, 50.0),
        (2023, 12, "", 1, 3, 1, 0, None),
        (2024, 1, "Home", 1, 1, 3, 36, 100.0),
        (2024, 1, "", 1, 3, 1, 0, None),
    ],
    "channel_transitions": [
        ("online", "store", 1, 1, 1.0),
        ("store", "online", 1, 1, 1.0),
    ],
    "cohort_retention": [
        (date(2023, 12, 1), 0, 2, 2, 1.0, 40, 20.0),
        (date(2023, 12, 1), 1, 2, 1, 0.5, 36, 38.0),
    ],
    "customer_value_scores": [
        (1, 3, 76, SATURDAY, NEW_YEAR, 0, 3, 3, 3),
        (2, 1, 0, SUNDAY, SUNDAY, 1, 1, 1, 1),
    ],
    "discount_performance": [
        ("Home", 0, 2, 2.0, 0, 40, 24, 0, 1.0),
        ("Home", Decimal("0.5"), 1, 3.0, 36, 36, 24, 0, 1.5),
        ("", 0, 2, 1.0, 0, 0, -4, 2, 1.0),
    ],
    "margin_at_historic_cost": [
        (2023, "Home", 40, 24, 26, 1),
        (2023, "", 0, -2, -2, 0),
        (2024, "Home", 36, 24, 24, 0),
        (2024, "", 0, -2, -2, 0),
    ],
    "new_vs_returning_revenue": [
        (2023, 12, "online", 2, 0, 40, 0),
        (2024, 1, "online", 0, 1, 0, 0),
        (2024, 1, "store", 0, 1, 0, 36),
    ],
    "order_value_percentiles": [
        (2023, "online", 2, 20.0, 1.5, 0, 40, 40),
        (2024, "online", 1, 0.0, 1.0, 0, 0, 0),
        (2024, "store", 1, 36.0, 1.0, 36, 36, 36),
    ],
    "payment_method_mix": [
        ("cash", "online", 4, 40, 0.0, 0.25),
        ("cash", "store", 1, 36, 0.0, 0.0),
        (None, "online", 1, 0, 1.0, 0.0),
    ],
    "price_volume_bridge": [
        (2024, "Home", -4, 10.0, 6.0, -20),
        (2024, "", 0, 0.0, 0.0, 0),
    ],
    "product_abc_classes": [
        (1, 56, 1, 56 / 76, "A"),
        (2, 20, 2, 1.0, "A"),
        (3, 0, None, None, "none"),
        (4, 0, None, None, "none"),
    ],
    "product_return_rates": [
        (1, "Home", 2, 0, 0, 0, 0.0, 0.25),
        (2, "Home", 1, 1, 0, 10, 0.5, 0.25),
        (3, "", 2, 0, 0, 0, 0.0, 0.0),
        (4, "Toys", 0, 0, 1, 0, None, None),
    ],
    "repurchase_gaps": [
        ("Retail", 1, 1, 1, 2.0, 2, 1.0),
        (None, 1, 0, 0, None, None, None),
    ],
    "revenue_restatement": [(2023, 12, 50, 40, -10, 0, 1), (2024, 1, 36, 36, 0, 0, 0)],
    "rolling_active_customers": [
        (SATURDAY, 1, 1, 1),
        (SUNDAY, 1, 2, 2),
        (NEW_YEAR, 1, 2, 2),
    ],
    "rolling_revenue": [
        ("online", SATURDAY, 40, 40, 40, 40),
        ("online", SUNDAY, 0, 40, 40, 40),
        ("online", NEW_YEAR, 0, 40, 40, 0),
        ("store", SATURDAY, 0, 0, 0, 0),
        ("store", SUNDAY, 0, 0, 0, 0),
        ("store", NEW_YEAR, 36, 36, 36, 36),
    ],
    "sales_cube": [
        (15, None, None, None, None, 4, 2, 76, 44),
        (14, None, None, None, "Retail", 3, 1, 76, 46),
        (14, None, None, None, None, 1, 1, 0, -2),
        (7, 2023, None, None, None, 2, 2, 40, 22),
        (7, 2024, None, None, None, 2, 1, 36, 22),
    ],
    "segment_migration_revenue": [
        (2023, "Online", "Retail", 1, 1, 40),
        (2023, None, None, 1, 1, 0),
        (2024, "Retail", "Retail", 1, 2, 36),
    ],
    "supplier_scorecard": [
        (2023, "Acme", 1, 1, 20, 12, 0, 1),
        (2023, "Bolt", 1, 1, 20, 12, 10, 1),
        (2023, None, 1, 1, 0, -2, 0, 3),
        (2024, "Acme", 1, 1, 36, 24, 0, 1),
        (2024, None, 1, 1, 0, -2, 0, 2),
    ],
    "warehouse_full_refresh": [
        (20231230, 1, "completed", 2, 1, 4, 40, 40, 16, 24),
        (20231231, 1, "completed", 1, 1, 1, 0, 0, 2, -2),
        (20231231, 1, "returned", 1, 1, 1, 10, 10, 4, 6),
        (20240101, 1, "cancelled", 1, 1, 1, 10, 10, 4, 6),
        (20240101, 1, "completed", 1, 1, 1, 0, 0, 2, -2),
        (20240101, 3, "completed", 1, 1, 3, 72, 36, 12, 24),
    ],
}
EXPECTED_CHECK_ROWS = {
    "defaulted_lookups": [
        ("channel", "phone", 1, 1, 10),
        ("channel", None, 1, 1, 0),
        ("unit_cost", "9", 1, 1, 0),
    ],
    "delivery_lag_profile": [(2023, 6, 4, 3, 3, 4, 0, date(2023, 6, 20))],
    "domain_check": [
        ("segment", "VIP", 2, 1),
        ("status", "Completed", 1, 1),
        ("channel", "phone", 1, 1),
    ],
    "duplicate_key_check": [
        ("src_customers", 1, 2, 2, 1, 2),
        ("src_products", 1, 2, 1, 4, 5),
        ("src_order_items", 1, 2, 2, 12, 13),
    ],
    "fact_quarantine": [
        (14, 3, 2, 1, "bad_segment"),
        (15, 4, 3, 9, "no_date"),
        (16, 5, 5, 2, "no_cost"),
        (17, 6, None, 1, "no_order"),
        (18, 7, 77, 1, "no_order"),
    ],
    "foreign_key_check": [
        ("customer", 2, 1, 1, True),
        ("customer", None, 1, 1, False),
        ("date", None, 1, 1, False),
        ("product", 2, 1, 1, True),
        ("product", 9, 1, 1, False),
    ],
    "line_subtotal_check": [
        (13, 1, 1, Decimal("10.02"), 10, Decimal("0.02")),
        (16, 5, 5, None, 10, None),
    ],
    "list_price_check": [(1, date(2023, 6, 1), 10, 3, 10, 12, 2)],
    "order_total_reconciliation": [
        (2, "mismatch", 1, Decimal("9.98"), 10, Decimal("-0.02")),
        (3, "incomplete_items", 1, 5, None, None),
        (4, "no_items", 0, None, None, None),
        (5, "no_total", 2, None, 22, None),
    ],
    "orphan_items": [(17, 6, None, 1, LOAD_DATE, None), (18, 7, 77, 1, LOAD_DATE, 20)],
    "repeated_item_impact": [(2023, 6, 3, 32, 1, 10, 1000 / 22)],
    "required_value_check": [
        ("src_customers", "first_name", 3, 0, 1, 3),
        ("src_customers", "last_name", 3, 1, 0, 3),
        ("src_products", "product_name", 3, 0, 0, None),
        ("src_products", "category", 3, 0, 1, 6),
        ("src_products", "unit_cost", 3, 1, 0, 6),
        ("src_orders", "customer_id", 5, 1, 0, 9),
        ("src_orders", "order_date", 5, 1, 0, 9),
        ("src_orders", "status", 5, 0, 0, None),
        ("src_order_items", "order_id", 8, 1, 0, 17),
        ("src_order_items", "product_id", 8, 0, 0, None),
        ("src_order_items", "quantity", 8, 1, 0, 15),
        ("src_order_items", "unit_price", 8, 1, 0, 17),
        ("src_order_items", "discount", 8, 1, 0, 19),
    ],
    "revenue_tie_out": [
        (2023, 6, "completed", 3, 32),
        (2023, 6, "bad_segment", 1, 10),
        (2023, 6, "no_cost", 1, 10),
        (2023, 6, "no_date", 1, 0),
        (2023, 6, "no_order", 2, 20),
    ],
}
CASES = {
    **{name: (turn_of_the_year, rows) for name, rows in EXPECTED_REPORT_ROWS.items()},
    **{name: (faults, rows) for name, rows in EXPECTED_CHECK_ROWS.items()},
    "daily_revenue_anomalies": (
        nine_mondays,
        [
            (
                "online",
                date(2024, 2, 26),
                20,
                10.0,
                math.sqrt(8 / 7),
                10 / math.sqrt(8 / 7),
            )
        ],
    ),
    "approx_order_value_quantiles": (
        one_huge_order,
        [
            ("Retail", percentile, 1, LARGE_AMOUNT)
            for percentile in (10, 50, 90, 95, 99)
        ],
    ),
    "product_basket_centrality": (
        star_of_baskets,
        [(1, 2, 2, 18 / 37), (2, 1, 1, 19 / 74), (3, 1, 1, 19 / 74)],
    ),
}
# Results that are too long to work out in full.
ROW_FILTERS = {"sales_cube": "grouping_level in (7, 14, 15)"}


def plain(value: object) -> object:
    """A decimal without its trailing zeros, and as an int if it is whole."""
    if isinstance(value, Decimal):
        return int(value) if value == int(value) else value.normalize()
    return value


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """The selected jobs, run side by side in a session that compiles its plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", "true")
    session.conf.set("spark.sql.codegen.factoryMode", "FALLBACK")
    shops = {shop for shop, _ in CASES.values()}
    folders = {
        shop: shop().land(tmp_path_factory.mktemp(shop.__name__)) for shop in shops
    }

    def run(name: str) -> list:
        result = get_all_jobs()[name](session, folders[CASES[name][0]])
        rows = result.filter(ROW_FILTERS.get(name, "true")).collect()
        return [tuple(map(plain, row)) for row in rows]

    pool = ThreadPoolExecutor(6)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    yield {case["name"]: pool.submit(run, case["name"]) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_the_rows_worked_out_by_hand(results, name):
    assert_rows(results[name].result(), CASES[name][1])
