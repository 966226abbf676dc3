"""Size-balanced sharding using a fixed number of virtual slots.

A record's ID always hashes to the same virtual slot. A small, versioned map assigns each slot to a
shard. Rebalancing updates that map, so only the reassigned slots move.
No Python runs on the executors; the driver handles one value per slot.
"""

import heapq
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.ordered import running_totals
from salesmart.storage.store import Store, Table

SLOT_MAPS = Table(
    "slot_maps",
    {"virtual_slot": "int", "shard": "int", "version": "int"},
    partition_by="version",
)
RECORD_OVERHEAD = 16


def record_size() -> Column:
    """Return a document's size in bytes: the UTF-8 length of ``text`` plus a fixed overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def rebalance_slots(
    sizes: Sequence[int], current: Sequence[int | None], num_shards: int
) -> list[int]:
    """Assign each slot to a shard, limiting data movement from the ``current`` map.

    Each shard retains its slots, largest first, as long as they fit its target size. The rest are
    assigned, largest first, to the least-loaded shard. Empty slots are assigned round-robin to
    spread future records.
    """
    target_size = sum(sizes) / num_shards
    assignments = list(current)
    loads = [0] * num_shards
    unassigned_slots = []
    for slot in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        shard = assignments[slot]
        shard_exists = shard is not None and shard < num_shards
        if not sizes[slot]:
            assignments[slot] = slot % num_shards
        elif shard_exists and (
            not loads[shard] or loads[shard] + sizes[slot] / 2 <= target_size
        ):
            loads[shard] += sizes[slot]
        else:
            unassigned_slots.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, assignments[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[slot], assignments[slot]))
    return assignments


class ShardMap:
    """A versioned slot-to-shard map in a store. The first version fixes the number of slots.

    Records require a ``doc_id`` and, for rebalancing, a ``size`` (null is treated as 0). Rows with
    the same ID share a slot, as do all rows with a null ID, and they are not deduplicated. Output
    columns overwrite input columns with the same name.
    """

    def __init__(self, store: Store, slots: int = 8192):
        self._store = store
        self.slots = store.snapshot().marks.get("virtual_slots", slots)

    @property
    def version(self) -> int:
        """The latest map version, or 0 if none has been written."""
        return self._store.snapshot().marks.get("slot_map_version", 0)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the ``virtual_slot`` to ``shard`` mapping, defaulting to the latest version."""
        version = self.version if version is None else version
        if not 0 < version <= self.version:
            raise LookupError(f"The store has no slot map of version {version}.")
        return self._store.snapshot().read(SLOT_MAPS, [version]).drop("version")

    def _slot(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col("doc_id").cast("string")), F.lit(self.slots)
        ).cast("int")

    def rebalance(self, df: DataFrame, num_shards: int) -> int:
        """Write a new map that balances bytes across ``num_shards`` and return its version.

        If the input is empty, the slots themselves are distributed evenly.
        """
        if not 0 < num_shards <= self.slots:
            raise ValueError(
                f"The number of shards must lie between 1 and {self.slots}."
            )
        size_by_slot = dict(df.groupBy(self._slot()).agg(F.sum("size")).collect())
        current = dict(self.read().collect()) if self.version else {}
        slot_ids = range(self.slots)
        sizes = [size_by_slot.get(slot) or 0 for slot in slot_ids]
        assignments = rebalance_slots(
            sizes, [current.get(slot) for slot in slot_ids], num_shards
        )
        version = self.version + 1
        entries = F.posexplode(
            F.from_json(F.lit(json.dumps(assignments)), "array<int>")
        )
        slot_map_df = self._store.spark.range(1, numPartitions=1).select(
            entries.alias("virtual_slot", "shard"), F.lit(version).alias("version")
        )
        with self._store.update() as txn:
            txn.append(SLOT_MAPS, slot_map_df)
            txn.marks.update(virtual_slots=self.slots, slot_map_version=version)
        return version

    def moves(self, old_version: int, new_version: int) -> DataFrame:
        """Return the slots reassigned between two versions, with ``old_shard`` and ``shard``."""
        old_df = self.read(old_version).withColumnRenamed("shard", "old_shard")
        return old_df.join(self.read(new_version), "virtual_slot").filter(
            "old_shard != shard"
        )

    def assign(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` columns.

        The map has only one row per slot, so it is broadcast to avoid a shuffle.
        """
        slotted_df = df.drop("shard").withColumn("virtual_slot", self._slot())
        return slotted_df.join(F.broadcast(self.read(version)), "virtual_slot")

    def write(self, df: DataFrame, path: str, version: int | None = None) -> None:
        """Write the records to a new directory as Parquet, partitioned by shard."""
        assigned_df = self.assign(df, version).hint("rebalance", "shard")
        sorted_df = assigned_df.sortWithinPartitions("shard", "virtual_slot")
        sorted_df.write.partitionBy("shard").parquet(path)


def with_positions(assigned_df: DataFrame) -> DataFrame:
    """Add ``position``, a contiguous zero-based index within each shard, ordered by slot and ID.

    Records are numbered in evenly sized ranges, so no task processes an entire shard or slot. Rows
    with the same ID are split by source partition to handle skew.
    """
    packed_df = assigned_df.selectExpr(
        "shard",
        "virtual_slot",
        "doc_id",
        "spark_partition_id() as origin",
        "struct(*) as record",
    )
    order_by = ["virtual_slot", "doc_id", "origin"]
    totals_df = running_totals(
        packed_df.withColumn("rows", F.lit(1)), ["rows"], order_by, ["shard"]
    )
    indexed_record = F.col("record").withField("position", F.col("rows_before"))
    return totals_df.select(indexed_record.alias("record")).select("record.*")
