"""As-of join for point-in-time lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.frames import union_all


def as_of(
    df: DataFrame, history: DataFrame, key_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Add the key's latest ``history`` value as of each row's date, falling back to its earliest.

    Both inputs must have at most one row per key and date. They are unioned into one timeline per
    key, bounded by the date range, so no row is ever compared with every entry of its key.
    """
    timeline = union_all(
        [df, history.select(key_col, date_col, F.struct(value_col).alias("_entry"))]
    )
    is_query_row = F.isnull("_entry")
    window = Window.partitionBy(key_col).orderBy(date_col, is_query_row)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entry = F.coalesce(
        F.last("_entry", ignorenulls=True).over(running_window),
        F.first("_entry", ignorenulls=True).over(full_window),
    )
    return (
        timeline.withColumn(value_col, entry[value_col])
        .filter(is_query_row)
        .drop("_entry")
    )
