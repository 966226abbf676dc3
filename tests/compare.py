"""Helpers for comparing Spark results with rows from DuckDB or plain Python."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from salesmart.statements import expand_statement, get_statement

_SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each landed table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query that can reference the current-record, ``sales`` and ``baskets`` CTEs."""
    with connect(data_dir) as connection:
        return connection.sql(
            expand_statement("WITH $current, $sales, $baskets\n") + query
        ).fetchall()


def _sort_key(row: Sequence) -> list:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values + [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-8)
    return one == other


def assert_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered=False
) -> None:
    """Assert that the rows match, including duplicates, within floating-point tolerance."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_statement(
    result: DataFrame, job: Callable, data_dir: str, in_any_order: bool = False
) -> None:
    """Assert that a job's result matches its SQL statement's schema, rows and ordering, if any."""
    statement = get_statement(job)
    ordered = "\nORDER BY" in statement and not in_any_order
    with connect(data_dir) as connection:
        expected = connection.sql(statement)
        type_names = (str(dtype).lower() for dtype in expected.types)
        expected_dtypes = zip(
            expected.columns,
            (_SPARK_TYPE_NAMES.get(t, t) for t in type_names),
            strict=True,
        )
        assert result.dtypes == list(expected_dtypes)
        assert_rows(result.collect(), expected.fetchall(), ordered)
