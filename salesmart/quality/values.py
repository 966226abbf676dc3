"""Single-source data quality checks: required values, allowed values and duplicate ids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.domain import CHANNEL_NAMES, SEGMENTS, STATUSES
from salesmart.operators.frames import explode_rows, union_all
from salesmart.operators.joins import lookup
from salesmart.sources.landing import Sources, landed_table
from salesmart.sources.layouts import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SourceLayout,
)

# The source columns that feed a required column of the warehouse.
REQUIRED_COLUMNS = {
    CUSTOMERS: ("first_name", "last_name"),
    PRODUCTS: ("product_name", "category", "unit_cost"),
    ORDERS: ("customer_id", "order_date", "status"),
    ORDER_ITEMS: ("order_id", "product_id", "quantity", "unit_price", "discount"),
}
ALLOWED_VALUES = {
    CUSTOMERS: {"segment": SEGMENTS},
    ORDERS: {"status": STATUSES, "channel": CHANNEL_NAMES},
}


def _count_missing_values(
    df: DataFrame, layout: SourceLayout, columns: Sequence[str]
) -> DataFrame:
    def build_metrics_sql(name: str) -> str:
        is_blank = f"trim({name}) = ''" if layout.columns[name] == "string" else "false"
        return f"""struct(
            '{landed_table(layout).name}' as table_name,
            '{name}' as column_name,
            count(*) as rows_checked,
            count_if({name} is null) as null_rows,
            count_if({is_blank}) as blank_rows,
            min(row_no) filter (where {name} is null or {is_blank}) as first_bad_row_no
        )"""

    metrics = df.selectExpr(
        f"array({', '.join(map(build_metrics_sql, columns))}) as findings"
    )
    return metrics.select(F.inline("findings"))


def count_missing_values(sources: Sources) -> DataFrame:
    """Count null and blank values per required column over all rows, in one pass per source."""
    return union_all(
        _count_missing_values(sources[layout], layout, columns)
        for layout, columns in REQUIRED_COLUMNS.items()
    )


def _find_invalid_values(
    df: DataFrame, layout: SourceLayout, allowed_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    unpivoted = explode_rows(
        {
            "column_name": name,
            "bad_value": F.when(~F.col(name).isin(*allowed), F.col(name)),
        }
        for name, allowed in allowed_by_column.items()
    )
    invalid_rows = df.select(layout.key, "row_no", unpivoted).filter(
        "bad_value is not null"
    )
    latest_row_numbers = df.groupBy(layout.key).agg(
        F.max("row_no").alias("last_row_no")
    )
    return lookup(invalid_rows, latest_row_numbers, layout.key).selectExpr(
        "column_name", "bad_value", "row_no = last_row_no as is_current"
    )


def find_invalid_values(sources: Sources) -> DataFrame:
    """Return each invalid segment, status and channel with its total and current row counts."""
    invalid_rows = union_all(
        _find_invalid_values(sources[layout], layout, allowed_by_column)
        for layout, allowed_by_column in ALLOWED_VALUES.items()
    )
    return invalid_rows.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("source_rows"),
        F.count_if("is_current").alias("current_rows"),
    )


def _find_duplicate_ids(df: DataFrame, layout: SourceLayout) -> DataFrame:
    versions = df.groupBy(*layout.columns).agg(
        F.count("*").alias("copies"),
        F.min("row_no").alias("first"),
        F.max("row_no").alias("last"),
    )
    key_stats = versions.groupBy(F.col(layout.key).alias("key_value")).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_versions"),
        F.min("first").alias("first_row_no"),
        F.max("last").alias("last_row_no"),
    )
    table_name = F.lit(landed_table(layout).name).alias("table_name")
    return key_stats.filter("row_count > 1").select(table_name, "*")


def find_duplicate_ids(sources: Sources) -> DataFrame:
    """Return the duplicate ids in each source. One distinct version means exact duplicates."""
    return union_all(_find_duplicate_ids(df, layout) for layout, df in sources.items())
