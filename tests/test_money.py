"""Tests for the precision and rounding of monetary expressions."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa

from salesmart.functions.money import rounded_ratio
from salesmart.plans.mart import MEASURES
from salesmart.plans.sales import with_measures


def test_measures_are_exact_at_type_limits(spark):
    item_df = spark.sql("""
        SELECT int(-2147483648) AS quantity, 9999999999.99 AS unit_price, -99.99 AS discount,
            -99999999999999.9999 AS unit_cost
        """)

    gross = -(2**31) * Fraction("9999999999.99")
    net = gross * Fraction("100.99")
    cogs = 2**31 * Fraction("99999999999999.9999")
    measures = with_measures(item_df).select(*MEASURES).first()
    assert list(map(Fraction, measures)) == [gross, net, cogs, net - cogs]


def test_rounded_ratio_rounds_ties_away_from_zero_and_near_ties_to_nearest(spark):
    rng = random.Random(3)
    pairs = [("1.005", "1"), ("-1.005", "1"), ("1", "-8"), ("0", "3"), ("1", "0")]
    pairs += [
        ("1004999999999999999.9999", "1e18"),
        ("1005000000000000000.0001", "1e18"),
    ]
    pairs += [
        (rng.randint(-9999, 9999), rng.choice([8, 40, 200, 7])) for _ in range(200)
    ]
    dtype = pa.decimal128(38, 4)
    table = pa.table(
        [pa.array(map(Decimal, col), dtype) for col in zip(*pairs)], names=["a", "b"]
    )

    def expected_ratio(dividend, divisor):
        if not Fraction(divisor):
            return None
        cents = 100 * Fraction(dividend) / Fraction(divisor)
        return math.copysign(math.floor(abs(cents) + Fraction(1, 2)), cents) / 100

    actual = spark.createDataFrame(table).select(rounded_ratio("a", "b")).collect()
    assert [row[0] for row in actual] == [expected_ratio(*pair) for pair in pairs]
