"""Calendar keys and attributes, derived directly from the date so no join is needed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hardcoded English names, since Spark's date formatting converts via the session time zone.
_MONTHS = "January February March April May June July August September October November December"
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
_SATURDAY = 5


def month_id(date_col: Column | str) -> Column:
    """Return the YYYYMM integer key for a date."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_id(date_col: Column | str) -> Column:
    """Return the YYYYMMDD integer key for a date."""
    return month_id(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key_col: str) -> Column:
    """Convert a YYYYMMDD key column to a date."""
    return F.expr(
        f"make_date({key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100)"
    )


def year_and_month(date_col: Column | str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def split_month_id() -> list[Column]:
    """Split ``month_id`` into ``year`` and ``month`` columns."""
    return [F.expr("int(month_id div 100) as year"), F.expr("month_id % 100 as month")]


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name for a date."""
    return F.split_part(F.lit(_MONTHS), F.lit(" "), F.month(date_col))


def weekday_name(date_col: Column | str) -> Column:
    """Return the full English weekday name for a date."""
    return F.split_part(F.lit(_WEEKDAYS), F.lit(" "), F.weekday(date_col) + 1)


def is_weekend(date_col: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(date_col) >= _SATURDAY
