"""Validate stored tables against their declared constraints, which Parquet does not enforce."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import explode_rows, union_all
from salesmart.storage.store import Snapshot
from salesmart.warehouse.schema import STAR_TABLES, StarTable


class ConstraintError(ValueError):
    """Raised when a table violates one of its constraints."""


def _count_violations(
    table: StarTable, df: DataFrame, checks: dict[tuple[str, str], Column]
) -> DataFrame:
    """Return one violation count row per check, given aggregates keyed by (kind, column)."""
    aliases = {check: "_".join(check) for check in checks}
    counts = df.agg(
        *(count_expr.alias(aliases[check]) for check, count_expr in checks.items())
    )
    return counts.select(
        explode_rows(
            {
                "table_name": table.name,
                "constraint_kind": kind,
                "column_name": column,
                "violations": F.coalesce(alias, F.lit(0)),
            }
            for (kind, column), alias in aliases.items()
        )
    )


def find_missing_parent_keys(
    snapshot: Snapshot, df: DataFrame, parent: StarTable
) -> DataFrame:
    """Return foreign keys missing from ``parent``, each with its ``count`` of referencing rows."""
    key_counts = df.filter(F.isnotnull(parent.key)).groupBy(parent.key).count()
    # Avoid an anti join: Spark would push it below the aggregation and shuffle every row.
    parent_keys = snapshot.read(parent).select(parent.key, F.lit(True).alias("held"))
    return (
        key_counts.join(parent_keys, parent.key, "left")
        .filter(F.isnull("held"))
        .drop("held")
    )


def _table_checks(snapshot: Snapshot, table: StarTable) -> Iterator[DataFrame]:
    df = snapshot.read(table)
    row_checks = {
        ("not_null", name): F.count_if(F.isnull(name)) for name in table.required
    }
    for name, values in table.allowed.items():
        row_checks["allowed_values", name] = F.count_if(~F.col(name).isin(*values))
    yield _count_violations(table, df, row_checks)

    for name in (table.key, *table.unique):
        duplicate_count = F.count(name) - F.count_distinct(name)
        yield _count_violations(table, df, {("unique", name): duplicate_count})

    for parent in table.parents:
        missing_keys = find_missing_parent_keys(snapshot, df, parent)
        yield _count_violations(
            table, missing_keys, {("foreign_key", parent.key): F.sum("count")}
        )


def constraint_report(
    snapshot: Snapshot, tables: Sequence[StarTable] = STAR_TABLES
) -> DataFrame:
    """Return one row per declared constraint, with the number of stored rows that violate it."""
    return union_all(
        check for table in tables for check in _table_checks(snapshot, table)
    )


def enforce_constraints(
    snapshot: Snapshot, tables: Sequence[StarTable] = STAR_TABLES
) -> None:
    """Raise if any constraint is violated. On a draft, this prevents it from being committed."""
    violations = constraint_report(snapshot, tables).filter("violations > 0").collect()
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{row.table_name}.{row.column_name} breaks {row.constraint_kind} "
                f"in {row.violations} rows"
                for row in violations
            )
        )
