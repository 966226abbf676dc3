"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_days(
    daily: DataFrame, date_col: str, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Fill in missing dates so that every series covers the overall date range.

    ``daily`` has one row per date and series; its other columns are 0 on the added dates. Window
    size is the number of days times the number of series, so the number of series must be small.
    """
    series_window = Window.partitionBy(*series_cols).orderBy(date_col)
    global_window = Window.partitionBy()
    is_first_row = F.row_number().over(series_window) == 1
    date_ranges = daily.withColumns(
        {
            "_from": F.when(
                is_first_row, F.min(date_col).over(global_window)
            ).otherwise(F.col(date_col)),
            "_to": F.coalesce(
                F.lead(date_col).over(series_window) - 1,
                F.max(date_col).over(global_window),
            ),
        }
    )
    exploded = date_ranges.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.datediff("_to", "_from")))
    )
    filled_date = F.date_add("_from", "_offset")
    measures = (
        F.when(filled_date == F.col(date_col), F.col(name)).otherwise(0).alias(name)
        for name in daily.columns
        if name not in (date_col, *series_cols)
    )
    return exploded.select(*series_cols, filled_date.alias(date_col), *measures)
