"""Test that store commits are atomic and scratch spaces delete only their own files."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from salesmart.storage import corrections, ranges, retention, scratch
from salesmart.storage.merge import insert_missing, upsert
from salesmart.storage.store import Store, Table
from salesmart.storage.upkeep import compact, find_unused_folders
from tests.compare import assert_rows

UNPARTITIONED_TABLE = Table("plain", {"id": "bigint", "month_id": "int"})
PARTITIONED_TABLE = Table(
    "monthly", UNPARTITIONED_TABLE.columns, partition_by="month_id"
)


@pytest.fixture
def rows(spark):
    def create_df(*pairs):
        return spark.sql(f"VALUES {', '.join(map(str, pairs))} AS made(id, month_id)")

    return create_df


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(PARTITIONED_TABLE).dtypes == list(
        PARTITIONED_TABLE.columns.items()
    )
    assert store.read(PARTITIONED_TABLE).isEmpty()


def test_each_update_increments_version(store):
    for version in range(10):
        assert store.version() == version
        with store.update():
            pass


def test_failed_update_leaves_tables_unchanged(store, rows):
    with store.update() as txn:
        txn.replace(UNPARTITIONED_TABLE, rows((1, 1)))

    with pytest.raises(InterruptedError), store.update() as txn:
        txn.replace(UNPARTITIONED_TABLE, rows((2, 2)))
        txn.append(PARTITIONED_TABLE, rows((3, 3)))
        raise InterruptedError

    assert list(store.snapshot().tables) == ["plain"]
    assert_rows(store.read(UNPARTITIONED_TABLE).collect(), [(1, 1)])


def test_reader_is_isolated_from_later_updates(store, rows):
    old_df = store.save("plain", rows((1, 1)))
    new_df = store.save("plain", rows((2, 2)))

    assert (old_df.first().id, new_df.first().id) == (1, 2)


def test_concurrent_updates_fail_on_second_commit(store):
    with pytest.raises(FileExistsError), store.update() as slow_txn:
        slow_txn.marks["writer"] = "slow"
        with store.update() as fast_txn:
            fast_txn.marks["writer"] = "fast"

    assert store.snapshot().marks == {"writer": "fast"}


def test_replace_partitions_preserves_other_partition_files(store, rows):
    with store.update() as txn:
        txn.replace(PARTITIONED_TABLE, rows((1, 1), (2, 2), (3, 3)))
    unchanged_files = txn.read(PARTITIONED_TABLE, [1]).inputFiles()

    with store.update() as txn:
        txn.replace_partitions(PARTITIONED_TABLE, rows((4, 2)), [2, 3])

    assert_rows(store.read(PARTITIONED_TABLE).collect(), [(1, 1), (4, 2)])
    assert set(unchanged_files) < set(store.read(PARTITIONED_TABLE).inputFiles())


@pytest.mark.parametrize(
    ("merge", "kept"), [(upsert, (2, 9)), (insert_missing, (2, 2))]
)
def test_merge_by_key(store, rows, merge, kept):
    with store.update() as txn:
        txn.replace(UNPARTITIONED_TABLE, rows((1, 1), (2, 2)))
        merge(txn, UNPARTITIONED_TABLE, "id", rows((2, 9), (3, 9)))

    assert_rows(store.read(UNPARTITIONED_TABLE).collect(), [(1, 1), kept, (3, 9)])


@pytest.mark.parametrize(
    "table",
    [replace(UNPARTITIONED_TABLE, key="id"), replace(PARTITIONED_TABLE, key="id")],
)
def test_corrections_merge_on_read_and_compaction_preserves_rows(store, rows, table):
    with store.update() as txn:
        txn.replace(table, rows((1, 1), (2, 2), (3, 3), (4, 4)))
        base_paths = txn.paths(table)
        corrections.apply_diff(
            txn, table, rows((1, 1), (2, 2), (3, 3)), rows((1, 1), (2, 5))
        )
        corrections.apply_diff(txn, table, rows((2, 5), (4, 4)), rows((2, 2)))
        insert_missing(txn, table, "id", rows((1, 9), (3, 3)))
    expected = [(1, 1), (2, 2), (3, 3)]

    assert txn.paths(table) == base_paths
    assert 1 not in {row.id for row in txn.read(table.corrections).collect()}
    assert_rows(store.read(store.snapshot().tables[table.name]).collect(), expected)

    assert corrections.compact_all_corrections(store) == [table.name]
    assert store.snapshot().paths(table.corrections) == []
    assert_rows(store.read(table).collect(), expected)


def test_auto_compacts_only_partitions_with_many_corrections(store, rows, monkeypatch):
    monkeypatch.setattr(corrections, "FOLD_FROM_ROWS", 2)
    table = replace(PARTITIONED_TABLE, key="id")
    unchanged_rows = [(i, 2) for i in range(10, 20)]

    with store.update() as txn:
        txn.replace(table, rows((1, 1), (2, 1), (3, 2), *unchanged_rows))
        corrections.apply_diff(
            txn, table, rows((1, 1), (3, 2)), table.empty(store.spark)
        )

    assert list(txn.pieces(table.corrections)) == [2]
    assert_rows(store.read(table).collect(), [(2, 1), *unchanged_rows])


def test_compaction_and_unused_dir_cleanup_preserve_rows(store, rows):
    batches = [[(1, 1), (2, 2)], [(3, 2)], [(4, 2)]]
    for batch in batches:
        with store.update() as txn:
            txn.append(UNPARTITIONED_TABLE, rows(*batch))
            txn.append(PARTITIONED_TABLE, rows(*batch))
    assert find_unused_folders(store) == []

    assert compact(store, max_pieces=2) == ["monthly", "plain"]
    unused_dirs = find_unused_folders(store)
    for path in unused_dirs:
        shutil.rmtree(path)

    assert len(unused_dirs) == 6
    assert len(store.snapshot().paths(PARTITIONED_TABLE)) == 2
    for table in (UNPARTITIONED_TABLE, PARTITIONED_TABLE):
        assert_rows(store.read(table).collect(), sum(batches, []))


@pytest.fixture
def no_retention(spark):
    spark.conf.set(retention.RETENTION_SETTING, "0")
    yield
    spark.conf.unset(retention.RETENTION_SETTING)


def list_write_dirs(root) -> set[str]:
    return {path.name for path in Path(root).glob("tables/*/write=*")}


def test_replaced_dirs_are_deleted_only_after_retention_period(
    store, rows, monkeypatch
):
    first_df = store.save("plain", rows((0, 0)))
    for row_id in (1, 2):
        store.save("plain", rows((row_id, 0)))
    assert len(list_write_dirs(store.root)) == 3 and first_df.first().id == 0

    two_days_later = retention.monotonic() + 2 * 24 * 60 * 60
    monkeypatch.setattr(retention, "monotonic", lambda: two_days_later)
    previous_df = store.read(UNPARTITIONED_TABLE)
    latest_df = store.save("plain", rows((3, 0)))

    assert len(list_write_dirs(store.root)) == 2
    assert (previous_df.count(), latest_df.first().id) == (1, 3)


def test_write_dir_is_retained_while_any_partition_is_referenced(
    store, rows, no_retention
):
    with store.update() as txn:
        txn.replace(PARTITIONED_TABLE, rows((1, 1), (2, 2)))
    for row_id in range(3, 7):
        with Store(store.spark, store.root).update() as txn:
            txn.replace_partitions(PARTITIONED_TABLE, rows((row_id, 2)), [2])

    assert len(list_write_dirs(store.root)) == 3
    assert_rows(store.read(PARTITIONED_TABLE).collect(), [(1, 1), (6, 2)])


def test_dirs_written_by_another_run_are_never_deleted(
    store, rows, no_retention, tmp_path
):
    store.save("plain", rows((0, 0)))
    clone = Store(store.spark, str(shutil.copytree(store.root, tmp_path / "found")))
    existing_dirs = list_write_dirs(clone.root)

    for row_id in range(4):
        clone.save("plain", rows((row_id, 0)))

    assert (
        existing_dirs < list_write_dirs(clone.root)
        and len(list_write_dirs(clone.root)) == 3
    )


@pytest.mark.parametrize(
    ("at_most", "kept", "plan"),
    [
        (ranges.MAX_LISTED_IDS, [1, 3], "PushedFilters: [In(id"),
        (ranges.MAX_BROADCAST_IDS, [1, 3], "LeftSemi, BuildRight"),
        (ranges.MAX_BROADCAST_IDS + 1, [1, 2, 3], "PushedFilters: []"),
    ],
)
def test_prunes_table_to_batch_keys_without_shuffle(
    store, rows, capsys, at_most, kept, plan
):
    with store.update() as txn:
        txn.replace(
            replace(UNPARTITIONED_TABLE, sort_by="id"),
            rows((3, 0), (1, 0), (2, 0)).coalesce(1),
        )
    batch = store.spark.sql("VALUES 3, 3, null, 1, -7 AS made(id)")

    pruned_df = ranges.prune_for_join(
        store.read(UNPARTITIONED_TABLE), batch, "id", at_most
    )
    pruned_df.explain()

    explain_output = capsys.readouterr().out
    assert plan in explain_output and "hashpartitioning" not in explain_output
    assert [row.id for row in pruned_df.collect()] == kept
    assert ranges.prune_for_join(
        store.read(UNPARTITIONED_TABLE), batch.limit(0), "id", 0
    ).isEmpty()


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, rows):
    materialized_df = scratch.materialize(rows((1, 1)))

    with scratch.Scratch(spark) as scratch_space:
        assert scratch_space.keep(rows((2, 2))).first().id == 2
        assert scratch_space.path.startswith(scratch.get_checkpoint_dir(spark))

    assert not Path(scratch_space.path.removeprefix("file:")).exists()
    assert materialized_df.first().id == 1


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
    )

    assert scratch.get_checkpoint_dir(fake_spark) == "/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
