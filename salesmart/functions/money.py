"""Monetary expressions. Amounts use decimals so sums are exact and independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_AMOUNT = "decimal(28,4)"
TOTAL_AMOUNT = "decimal(38,4)"

# SQL expressions for line item amounts. A null discount is treated as zero.
LINE_DISCOUNT = "coalesce(discount, 0.00)"
LINE_GROSS = f"cast(quantity * unit_price as {LINE_AMOUNT})"
LINE_NET = f"cast(quantity * unit_price * (1 - {LINE_DISCOUNT}) as {LINE_AMOUNT})"
LINE_COST = f"cast(quantity * unit_cost as {LINE_AMOUNT})"
LINE_MEASURES = {
    "gross_revenue": LINE_GROSS,
    "net_revenue": LINE_NET,
    "cogs": LINE_COST,
    "gross_margin": f"cast({LINE_NET} - {LINE_COST} as {LINE_AMOUNT})",
}


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of ``amount`` over rows matching ``where``, or 0 if none match."""
    filtered_amount = (
        _to_column(amount) if where is None else F.when(where, _to_column(amount))
    )
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(TOTAL_AMOUNT)


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.expr(f"sum({name}) as {name}") for name in names]


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return F.try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return ratio(_to_column(part) * 100, whole)


def rounded_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide and round to two decimals, half away from zero. Return null if the divisor is 0.

    Plain double or decimal division can push the quotient across a rounding boundary. To avoid
    this, it is truncated exactly at the third decimal, which determines the rounding direction.
    """
    scaled_dividend = _to_column(dividend).cast(TOTAL_AMOUNT) * 1000
    divisor = _to_column(divisor).cast(TOTAL_AMOUNT)
    scaled_quotient = F.try_divide(
        scaled_dividend - F.try_mod(scaled_dividend, divisor), divisor
    )
    return F.round(scaled_quotient / 1000, 2).cast("double")


def rounded_percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded to two decimals."""
    return rounded_ratio(_to_column(part) * 100, whole)
