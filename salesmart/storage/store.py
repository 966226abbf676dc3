"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A versioned JSON manifest, written last, lists the folders that
make up each table, and readers use the latest version. A job that fails midway therefore commits
nothing, and readers are isolated from concurrent loads. A store supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.winners import latest
from salesmart.storage import files
from salesmart.storage.retention import own_folders
from salesmart.storage.scratch import Scratch


@dataclass(frozen=True)
class Table:
    """A table definition: name, column SQL types and optional integer partition column.

    ``generated`` holds the SQL expressions for columns derived from other columns at write time.
    Rows within each file are sorted by ``sort_by``. A table with a unique ``key`` can be corrected
    without being rewritten; see :mod:`salesmart.storage.corrections`.
    ``write_options`` are passed to the Parquet writer.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    generated: Mapping[str, str] = field(default_factory=dict)
    key: str | None = None
    sort_by: str | None = None
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def identity(self) -> list[str]:
        """The key and partition columns, which together identify a stored row."""
        return [name for name in (self.key, self.partition_by) if name]

    @property
    def corrections(self) -> "Table":
        """The companion table of updates and tombstones. The highest ``correction_no`` applies."""
        columns = {**self.columns, "correction_no": "int", "withdrawn": "boolean"}
        return Table(
            f"{self.name}_corrections", columns, self.partition_by, sort_by=self.sort_by
        )

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name and cast them to their declared types."""
        exprs = {name: f"`{name}`" for name in self.columns} | dict(self.generated)
        return df.selectExpr(
            *(
                f"cast({exprs[name]} as {dtype}) as `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        nulls = (
            f"cast(null as {dtype}) as `{name}`" for name, dtype in self.columns.items()
        )
        return spark.sql(f"select {', '.join(nulls)} limit 0")


_METADATA_FIELDS = ("columns", "partition_by", "key", "sort_by")


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class Snapshot:
    """A point-in-time view of a store's tables and job progress metadata (``marks``)."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self.marks: dict = manifest.setdefault("marks", {})
        self._entries: dict = manifest.setdefault("tables", {})

    @property
    def tables(self) -> dict[str, Table]:
        return {
            name: Table(name, **{attr: entry.get(attr) for attr in _METADATA_FIELDS})
            for name, entry in sorted(self._entries.items())
        }

    def _folders(self, table: Table) -> list[str]:
        return self._entries.get(table.name, {}).get("folders", [])

    def paths(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the table's data folders, for tools that read the files directly."""
        return [
            f"{self.root}/{folder}"
            for folder in self._folders(table)
            if partitions is None or _parse_partition_value(folder) in partitions
        ]

    def pieces(self, table: Table) -> dict[int | None, list[str]]:
        """Group the table's paths by partition value, using ``None`` if it is unpartitioned."""
        paths_by_partition = defaultdict(list)
        for path in self.paths(table):
            paths_by_partition[
                _parse_partition_value(path) if table.partition_by else None
            ].append(path)
        return paths_by_partition

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table or some of its partitions. A table that was never written is empty."""
        return self._corrected(table, lambda df: df, partitions)

    def read_picked(
        self,
        table: Table,
        row_filter: Callable[[DataFrame], DataFrame],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the rows that pass ``row_filter``, which must evaluate each row independently.

        The filter runs before corrections are applied, so excluded rows are never shuffled.
        """
        # Spark would otherwise push the anti join below the filter. This always-true predicate
        # acts as an optimizer barrier.
        barrier = F.spark_partition_id() >= 0
        return self._corrected(
            table, lambda df: row_filter(df).filter(barrier), partitions
        )

    def _corrected(
        self,
        table: Table,
        row_filter: Callable[[DataFrame], DataFrame],
        partitions: Collection[int] | None,
    ) -> DataFrame:
        base_df = row_filter(self.read_uncorrected(table, partitions))
        if not self.paths(table.corrections, partitions):
            return base_df
        corrections_df = self.read(table.corrections, partitions)
        unchanged_df = base_df.join(corrections_df, table.identity, "left_anti").select(
            *table.columns
        )
        latest_df = latest(corrections_df, *table.identity, by="correction_no")
        return unchanged_df.union(
            row_filter(latest_df.filter("not withdrawn").select(*table.columns))
        )

    def read_uncorrected(
        self, table: Table, partitions: Collection[int] | None
    ) -> DataFrame:
        paths = self.paths(table, partitions)
        return self._scan(table, paths) if paths else table.empty(self.spark)

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(table.ddl)
        if not table.partition_by:
            return reader.parquet(*paths)
        partitioned_reader = reader.option(
            "basePath", f"{self.root}/tables/{table.name}"
        )
        return partitioned_reader.parquet(*paths).selectExpr(*table.columns)


class Draft(Snapshot):
    """An uncommitted snapshot. It reads its own writes, which other readers cannot see yet."""

    def _record(self, table: Table, folders: Sequence[str]) -> None:
        metadata = {attr: getattr(table, attr) for attr in _METADATA_FIELDS}
        self._entries[table.name] = {**metadata, "folders": list(folders)}

    def _write(self, table: Table, df: DataFrame, rebalance: bool = True) -> list[str]:
        folder = own_folders(self.root).new(table.name)
        path = f"{self.root}/{folder}"
        if not table.partition_by:
            typed_df = table.conform(df)
            sorted_df = (
                typed_df.sortWithinPartitions(table.sort_by)
                if table.sort_by
                else typed_df
            )
            sorted_df.write.options(**table.write_options).parquet(path)
            return [folder]
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        partition_expr = F.expr(
            table.generated.get(table.partition_by, table.partition_by)
        )
        partitioned_df = df.withColumn(table.partition_by, partition_expr)
        if rebalance:
            partitioned_df = partitioned_df.hint("rebalance", table.partition_by)
        output_df = table.conform(partitioned_df)
        if table.sort_by:
            output_df = output_df.sortWithinPartitions(
                table.partition_by, table.sort_by
            )
        output_df.write.options(**table.write_options).partitionBy(
            table.partition_by
        ).parquet(path)
        return [f"{folder}/{name}" for name in files.list_names(self.spark, path)]

    def declare(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._record(table, self._folders(table))

    def clear(self, table: Table) -> None:
        self._record(table, [])
        self._entries.pop(table.corrections.name, None)

    def replace(self, table: Table, df: DataFrame) -> None:
        self._record(table, self._write(table, df))
        self._entries.pop(table.corrections.name, None)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table from ``df``, using its schema, and read it back."""
        table = Table(name, dict(df.dtypes))
        self.replace(table, df)
        return self.read(table)

    def append(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows. Without ``rebalance``, each task writes one file per partition it holds."""
        self._record(table, self._folders(table) + self._write(table, df, rebalance))

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[int]
    ) -> None:
        """Overwrite the given partitions with ``df``; other partitions keep their files."""

        def get_retained_folders(tbl: Table) -> list[str]:
            return [
                folder
                for folder in self._folders(tbl)
                if _parse_partition_value(folder) not in partitions
            ]

        self._record(table, get_retained_folders(table) + self._write(table, df))
        if self._folders(table.corrections):
            self._record(table.corrections, get_retained_folders(table.corrections))

    def merge_pieces(self, table: Table, paths: Sequence[str]) -> None:
        """Compact the given table folders into one folder per partition."""
        retained_folders = [
            folder
            for folder in self._folders(table)
            if f"{self.root}/{folder}" not in paths
        ]
        self._record(
            table,
            retained_folders
            + self._write(table, self._scan(table, paths).hint("rebalance")),
        )

    def distribute(
        self, tables: Sequence[Table], df: DataFrame, target: Column
    ) -> None:
        """Append each row to the unpartitioned table named by ``target``, in a single pass."""
        folder = own_folders(self.root).new("distributed")
        path = f"{self.root}/{folder}"
        df.withColumn("target", target).write.partitionBy("target").parquet(path)
        partition_names = files.list_names(self.spark, path)
        for table in tables:
            new_folders = [
                f"{folder}/{name}"
                for name in partition_names
                if name == f"target={table.name}"
            ]
            self._record(table, self._folders(table) + new_folders)


class Store:
    """A folder of committed tables. Without a ``root``, it is deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or Scratch(spark).path).rstrip("/")

    def beside(self, name: str) -> "Store":
        """Return an independent store in a subfolder of this one."""
        return Store(self.spark, f"{self.root}/{name}")

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"

    def _manifest(self, version: int) -> dict:
        if not version:
            return {}
        return json.loads(files.read_text(self.spark, self._manifest_path(version)))

    def version(self) -> int:
        """Find the latest version by binary search, as streams write too many manifests to list."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root, self._manifest(self.version()))

    def has(self, table: Table) -> bool:
        return table.name in self.snapshot().tables

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def update(self, *, from_empty: bool = False) -> Iterator[Draft]:
        """Yield a draft of the current state, or an empty draft, and commit it on success."""
        version = self.version()
        manifest = {} if from_empty else self._manifest(version)
        yield Draft(self.spark, self.root, manifest)
        files.write_new_text(
            self.spark, self._manifest_path(version + 1), json.dumps(manifest)
        )
        committed_folders = [
            folder
            for entry in manifest["tables"].values()
            for folder in entry["folders"]
        ]
        own_folders(self.root).expire(self.spark, committed_folders)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table from ``df``, commit it and read it back."""
        with self.update() as draft:
            return draft.save(name, df)
