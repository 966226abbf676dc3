"""Publish the star schema to a SQL database over JDBC.

Executors write staging tables in parallel. A single database transaction then replaces dimension
rows by key and swaps in the staged fact table by renaming it, without copying its rows.
Publishing is therefore atomic, provided that the database supports transactional DDL.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import is_single_process
from salesmart.storage.files import java_class
from salesmart.storage.store import Snapshot
from salesmart.warehouse.schema import FACT_SALES, STAR_TABLES, StarTable
from salesmart.warehouse.stored import read_star_table, require_warehouse

URL_SETTING = "spark.salesmart.database.url"
TEXT_SETTING = "spark.salesmart.database.textBytes"

# Index the fact table on the columns that reports join and filter on.
_INDEXED_COLUMNS = {
    FACT_SALES.name: (*(parent.key for parent in FACT_SALES.parents), "status")
}


class TextTooLongError(ValueError):
    """Raised when a string exceeds the width of its database column."""


@dataclass(frozen=True)
class DatabaseConfig:
    """A JDBC URL, its connection properties, and the maximum number of concurrent writers.

    ``text_bytes`` is the width of the VARCHAR columns.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_bytes: int = 32_000


def embedded_database(spark: SparkSession, directory: str) -> DatabaseConfig:
    """Configure Spark's bundled Derby in a local directory, accessible only to this process."""
    parsed_url = urlsplit(directory)
    if not is_single_process(spark) or parsed_url.scheme not in ("", "file"):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that every executor can reach."
        )
    derby_home = Path(parsed_url.path)
    derby_home.mkdir(parents=True, exist_ok=True)
    properties = java_class(spark, "java.lang.System").getProperties()
    properties.putIfAbsent("derby.stream.error.file", str(derby_home / "derby.log"))
    properties.putIfAbsent("derby.storage.pageSize", "32768")
    properties.putIfAbsent("derby.storage.pageCacheSize", "2000")
    return DatabaseConfig(f"jdbc:derby:{derby_home / 'star'};create=true")


def configured_database(spark: SparkSession) -> DatabaseConfig | None:
    """Return the database config from the Spark session, or None if no URL is set."""
    url = spark.conf.get(URL_SETTING, None)
    text_bytes = int(spark.conf.get(TEXT_SETTING, str(DatabaseConfig.text_bytes)))
    return DatabaseConfig(url, text_bytes=text_bytes) if url else None


def _sql_type(database: DatabaseConfig, table: StarTable, column: str) -> str:
    data_type = table.columns[column]
    return (
        f"VARCHAR({database.text_bytes})"
        if data_type == "string"
        else data_type.upper()
    )


def _validate_text_lengths(
    snapshot: Snapshot, database: DatabaseConfig, table: StarTable
) -> None:
    """Raise if a string is too long for its column, rather than let the database truncate it."""
    string_cols = (
        name for name in table.model_columns if table.columns[name] == "string"
    )
    max_lengths = snapshot.read(table).agg(
        *(F.max(F.octet_length(name)).alias(name) for name in string_cols)
    )
    for name, length in max_lengths.first().asDict().items():
        if (length or 0) > database.text_bytes:
            raise TextTooLongError(
                f"{table.name}.{name} holds {length} bytes and the database takes "
                f"{database.text_bytes}; raise {TEXT_SETTING} if it can take more"
            )


def _create_table_sql(
    database: DatabaseConfig, table: StarTable, table_name: str
) -> str:
    columns = (
        f'"{name}" {_sql_type(database, table, name)}'
        + ("" if name in table.optional else " NOT NULL")
        for name in table.model_columns
    )
    checks = (f'CHECK ("{name}" IN {values})' for name, values in table.allowed.items())
    return f"CREATE TABLE {table_name} ({', '.join([*columns, *checks])})"


def _keys_and_indexes_sql(table: StarTable) -> list[str]:
    keys = [
        f'PRIMARY KEY ("{table.key}")',
        *(f'UNIQUE ("{name}")' for name in table.unique),
        *(
            f'FOREIGN KEY ("{parent.key}") REFERENCES {parent.name}'
            for parent in table.parents
        ),
    ]
    indexes = (
        f'CREATE INDEX {table.name}_by_{name} ON {table.name} ("{name}")'
        for name in _INDEXED_COLUMNS.get(table.name, ())
    )
    return [*(f"ALTER TABLE {table.name} ADD {key}" for key in keys), *indexes]


class _Transaction:
    def __init__(self, connection):
        self._connection = connection

    def execute(self, *statements: str) -> None:
        cursor = self._connection.createStatement()
        for statement in statements:
            cursor.executeUpdate(statement)
        cursor.close()

    def count_rows(self, table_name: str) -> int:
        cursor = self._connection.createStatement()
        result = cursor.executeQuery(f"SELECT COUNT(*) FROM {table_name}")
        result.next()
        row_count = result.getLong(1)
        cursor.close()
        return row_count

    def has_table(self, table_name: str) -> bool:
        metadata = self._connection.getMetaData()
        stored_name = (
            table_name.upper() if metadata.storesUpperCaseIdentifiers() else table_name
        )
        matches = metadata.getTables(
            None, self._connection.getSchema(), stored_name, None
        )
        found = matches.next()
        matches.close()
        return found


@contextmanager
def _transaction(
    spark: SparkSession, database: DatabaseConfig
) -> Iterator[_Transaction]:
    properties = java_class(spark, "java.util.Properties")()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    connection = java_class(spark, "java.sql.DriverManager").getConnection(
        database.url, properties
    )
    try:
        connection.setAutoCommit(False)
        yield _Transaction(connection)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


class _StagedTable(NamedTuple):
    """A staging table's name and expected row count."""

    name: str
    rows: int


def _stage_table(
    snapshot: Snapshot, database: DatabaseConfig, table: StarTable, staging_name: str
) -> _StagedTable:
    df = read_star_table(snapshot, table)
    if table is FACT_SALES:
        with _transaction(snapshot.spark, database) as transaction:
            transaction.execute(_create_table_sql(database, table, staging_name))
    writer = df.write.mode("append").options(
        numPartitions=database.connections, batchsize=10_000
    )
    writer.jdbc(database.url, staging_name, properties=dict(database.properties))
    return _StagedTable(staging_name, df.count())


def _insert_sql(
    database: DatabaseConfig, table: StarTable, staging_name: str, distinct: bool
) -> str:
    columns = ", ".join(f'"{name}"' for name in table.model_columns)
    values = ", ".join(
        f'CAST("{name}" AS {_sql_type(database, table, name)})'
        for name in table.model_columns
    )
    select = "SELECT DISTINCT" if distinct else "SELECT"
    return f"INSERT INTO {table.name} ({columns}) {select} {values} FROM {staging_name}"


def _rename_table_sql(database: DatabaseConfig, old_name: str, new_name: str) -> str:
    if database.url.startswith("jdbc:derby:"):
        return f"RENAME TABLE {old_name} TO {new_name}"
    return f"ALTER TABLE {old_name} RENAME TO {new_name}"


def _replace_table_sql(
    transaction: _Transaction,
    database: DatabaseConfig,
    table: StarTable,
    staged: _StagedTable,
    keep_unmatched: bool,
) -> list[str]:
    # A task retried after committing leaves duplicate rows in the staging table.
    has_duplicates = transaction.count_rows(staged.name) > staged.rows
    if table is FACT_SALES and not has_duplicates:
        return [
            _rename_table_sql(database, staged.name, table.name),
            *_keys_and_indexes_sql(table),
        ]
    insert_stmt = _insert_sql(database, table, staged.name, distinct=has_duplicates)
    if not transaction.has_table(table.name):
        # Building indexes after the load is much faster than updating them row by row.
        return [
            _create_table_sql(database, table, table.name),
            insert_stmt,
            *_keys_and_indexes_sql(table),
        ]
    key_filter = f' WHERE "{table.key}" IN (SELECT "{table.key}" FROM {staged.name})'
    return [
        f"DELETE FROM {table.name}{key_filter if keep_unmatched else ''}",
        insert_stmt,
    ]


def publish_to_database(
    snapshot: Snapshot, database: DatabaseConfig, keep_parents: bool = False
) -> None:
    """Load the five star schema tables, creating them if needed and replacing rows by primary key.

    Rows whose key is not in the warehouse are deleted, except dimension rows if ``keep_parents`` is
    set. Old sales are always removed: a refresh reassigns ids, so they would be double-counted.
    """
    require_warehouse(snapshot)
    for table in STAR_TABLES:
        _validate_text_lengths(snapshot, database, table)
    spark = snapshot.spark
    run_id = uuid4().hex[:12]
    staging_names = {
        table.name: f"staged_{table.name}_{run_id}" for table in STAR_TABLES
    }
    try:
        staged_tables = [
            _stage_table(snapshot, database, table, staging_names[table.name])
            for table in STAR_TABLES
        ]
        with _transaction(spark, database) as transaction:
            if transaction.has_table(FACT_SALES.name):
                transaction.execute(f"DROP TABLE {FACT_SALES.name}")
            for table, staged in zip(STAR_TABLES, staged_tables, strict=True):
                transaction.execute(
                    *_replace_table_sql(
                        transaction, database, table, staged, keep_parents
                    )
                )
    finally:
        with _transaction(spark, database) as transaction:
            tables_to_drop = filter(transaction.has_table, staging_names.values())
            transaction.execute(*(f"DROP TABLE {name}" for name in tables_to_drop))


def database_row_counts(spark: SparkSession, database: DatabaseConfig) -> DataFrame:
    """Query the database for the row count of each star schema table."""
    query = " UNION ALL ".join(
        f"SELECT CAST('{table.name}' AS VARCHAR(30)) AS \"table_name\", "
        f'CAST(COUNT(*) AS BIGINT) AS "row_count" FROM {table.name}'
        for table in STAR_TABLES
    )
    df = spark.read.jdbc(
        database.url, f"({query}) counts", properties=dict(database.properties)
    )
    return df.selectExpr("string(table_name) as table_name", "row_count")
