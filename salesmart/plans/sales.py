"""Validation rules that qualify an order item as a sale, and the measures of each sale.

Every item row is validated independently, including duplicates. The rules are defined once and
shared by two plans: loads label each item with its first failed rule, and reports keep the items
that pass all rules, which lets Spark convert outer joins to inner joins and push down the filters.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_id, month_id
from salesmart.functions.money import LINE_DISCOUNT, LINE_MEASURES
from salesmart.operators.joins import lookup
from salesmart.plans.current import CurrentRecords
from salesmart.plans.dimensions import (
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    with_customer_attributes,
    with_product_attributes,
)

NO_ORDER = "no_order"

# Rejection reasons in order of precedence, each mapped to the condition a valid item must meet.
ORDER_RULES = {
    NO_ORDER: "order_known",
    "no_date": "order_date is not null",
    "no_customer": "customer_known",
    "bad_segment": "segment_ok",
}
ITEM_RULES = {
    "no_product": "product_known",
    "no_cost": "unit_cost is not null",
    "no_quantity": "quantity is not null",
    "no_price": "unit_price is not null",
}
RULES = {**ORDER_RULES, **ITEM_RULES}


def orders_with_customers(current: CurrentRecords) -> DataFrame:
    """Left-join orders to their current customer attributes."""
    orders = current.orders.drop("row_no", "load_date").selectExpr(
        "* except (status)", "coalesce(status, '') as status", "true as order_known"
    )
    customers = with_customer_attributes(current.customers).selectExpr(
        "customer_id", "true as customer_known", "segment_ok", *CUSTOMER_ATTRIBUTES
    )
    return lookup(orders, customers, "customer_id", how="left")


def items_with_products(items: DataFrame, current: CurrentRecords) -> DataFrame:
    """Left-join items to their current product attributes."""
    products = with_product_attributes(current.products).selectExpr(
        "product_id", "true as product_known", "unit_cost", *PRODUCT_ATTRIBUTES
    )
    return lookup(items, products, "product_id", how="left")


def passes(rules: Mapping[str, str]) -> Column:
    """Return a predicate that is true if a row passes all rules, and false or null otherwise."""
    return F.expr(" and ".join(rules.values()))


def _filter_by_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    return df.filter(passes(rules))


def with_measures(items: DataFrame) -> DataFrame:
    """Add revenue, cost and margin to items that have their product's ``unit_cost``."""
    measures = (f"{expr} as {name}" for name, expr in LINE_MEASURES.items())
    return items.selectExpr(
        "* except (discount)", f"{LINE_DISCOUNT} as discount", *measures
    )


def get_valid_orders(current: CurrentRecords) -> DataFrame:
    """Return the orders that pass ``ORDER_RULES``, with their customer attributes."""
    return _filter_by_rules(orders_with_customers(current), ORDER_RULES)


def get_valid_items(items: DataFrame, current: CurrentRecords) -> DataFrame:
    """Return the items that pass ``ITEM_RULES``, with product attributes. Orders are not checked."""
    return _filter_by_rules(items_with_products(items, current), ITEM_RULES)


def filter_priced_items(items: DataFrame) -> DataFrame:
    """Keep items with a quantity and a price; these rules need no product lookup."""
    return _filter_by_rules(
        items, {reason: RULES[reason] for reason in ("no_quantity", "no_price")}
    )


def enrich_items(items: DataFrame, current: CurrentRecords) -> DataFrame:
    """Left-join each item to its product, its order and that order's customer."""
    orders = orders_with_customers(current)
    return lookup(items_with_products(items, current), orders, "order_id", how="left")


def breaks(reason: str) -> Column:
    """Return whether a row from :func:`enrich_items` fails the named rule."""
    return F.expr(f"({RULES[reason]}) is not true")


def first_failed_rule() -> Column:
    """Return the rejection ``reason`` for a row from :func:`enrich_items`, or null if valid."""
    return F.coalesce(*(F.when(breaks(reason), reason) for reason in RULES)).alias(
        "reason"
    )


def validate_items(items: DataFrame, current: CurrentRecords) -> DataFrame:
    """Return every item with its order's keys, its cost and its rejection ``reason``, if any."""
    lookup_cols = ("order_date", "customer_id", "channel_id", "status", "unit_cost")
    return enrich_items(items, current).select(
        *items.columns, *lookup_cols, first_failed_rule()
    )


def with_date_keys(sales: DataFrame) -> DataFrame:
    """Add the ``date_id`` and ``month_id`` keys to each sale."""
    return sales.withColumns(
        {"date_id": date_id("order_date"), "month_id": month_id("order_date")}
    )


def accepted_sales(validated_items: DataFrame) -> DataFrame:
    """Return the items that passed validation, with their date and month keys."""
    return with_date_keys(validated_items.filter("reason is null"))


def refused_items(validated_items: DataFrame) -> DataFrame:
    return validated_items.filter("reason is not null")
