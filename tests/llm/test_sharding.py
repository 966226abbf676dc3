"""Tests for balanced shard assignment and data movement during rebalancing."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from salesmart.llm import jobs
from salesmart.llm.sharding import ShardMap, rebalance_slots, with_positions
from salesmart.llm.tables import read_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    create_df,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

RECORD_SCHEMA = "doc_id long, size long"


def compute_shard_sizes(sizes, assignments):
    shard_sizes = Counter()
    for size, shard in zip(sizes, assignments, strict=True):
        shard_sizes[shard] += size
    return shard_sizes


def assert_contiguous_positions(rows, position_col):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[position_col])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize(("before", "after"), [(40, 41), (40, 30), (8, 16), (40, 40)])
def test_rebalance_equalizes_shards_with_near_minimal_data_movement(before, after):
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(8, 0.7)) for _ in range(8192)]
    old_shards = rebalance_slots(sizes, [None] * len(sizes), before)

    new_shards = rebalance_slots(sizes, old_shards, after)

    shard_sizes = compute_shard_sizes(sizes, new_shards)
    moved_bytes = sum(
        size
        for size, old, new in zip(sizes, old_shards, new_shards, strict=True)
        if old != new
    )
    assert sorted(shard_sizes) == list(range(after))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
    assert moved_bytes / sum(sizes) <= 1.05 * abs(after - before) / max(after, before)


def test_oversized_slot_gets_dedicated_shard_and_is_not_moved():
    sizes = [1000, *[10] * 30]
    assignments = rebalance_slots(sizes, [None] * 31, 4)

    assert sorted(compute_shard_sizes(sizes, assignments).values()) == [
        100,
        100,
        100,
        1000,
    ]
    assert rebalance_slots(sizes, assignments, 4) == assignments


def test_old_versions_remain_readable_and_only_reported_slots_move(spark, store):
    records = create_df(
        spark, [(doc_id, 16 + doc_id % 97) for doc_id in range(2000)], RECORD_SCHEMA
    )
    first_version = ShardMap(store, slots=256).rebalance(records, 4)
    reopened = ShardMap(store)
    second_version = reopened.rebalance(records, 5)

    old_shards = collect_by_doc_id(reopened.assign(records, first_version), "shard")
    moved_rows = [
        row
        for row in reopened.assign(records).collect()
        if row.shard != old_shards[row.doc_id]
    ]

    assert (first_version, second_version, reopened.slots) == (1, 2, 256)
    assert {
        (row.virtual_slot, old_shards[row.doc_id], row.shard) for row in moved_rows
    } == set(map(tuple, reopened.moves(first_version, second_version).collect()))
    assert 300 < len(moved_rows) < 500
    with pytest.raises(LookupError):
        reopened.read(3)


def test_assigns_positions_to_null_and_duplicate_rows(spark, store):
    rows = [(None, 20), (None, 30), (1, None), *[(2, 40)] * 3]
    rows += [(doc_id, 50) for doc_id in range(3, 30)]
    records = with_conflicting_columns(
        create_df(spark, rows, RECORD_SCHEMA)
    ).selectExpr("*", "'old' as shard")
    shard_map = ShardMap(store, slots=64)
    shard_map.rebalance(records, 3)

    assigned_rows = with_positions(shard_map.assign(records)).collect()

    assert Counter((row.doc_id, row.size) for row in assigned_rows) == Counter(rows)
    assert {row[name] for row in assigned_rows for name in CONFLICTING_COLUMNS} == {
        "mine"
    }
    assert_contiguous_positions(assigned_rows, "position")


def test_positions_are_contiguous_and_ordered_with_skewed_ids(spark, store):
    rows = [(i if i % 10 == 0 else 7, 20) for i in range(3000)]
    shard_map = ShardMap(store, slots=64)
    records = create_df(spark, rows, RECORD_SCHEMA)
    shard_map.rebalance(records, 3)

    assigned_rows = (
        with_positions(shard_map.assign(records)).orderBy("shard", "position").collect()
    )

    keys = [(row.shard, row.virtual_slot, row.doc_id) for row in assigned_rows]
    assert keys == sorted(keys) and len(keys) == len(rows)
    assert_contiguous_positions(assigned_rows, "position")


def test_empty_input_distributes_slots_evenly(spark, store):
    shard_map = ShardMap(store, slots=64)
    empty_df = create_df(spark, [], RECORD_SCHEMA)
    shard_map.rebalance(empty_df, 4)

    assert Counter(row.shard for row in shard_map.read().collect()) == dict.fromkeys(
        range(4), 16
    )
    assert with_positions(shard_map.assign(empty_df)).collect() == []


def test_written_shards_contain_each_record_exactly_once(spark, store, tmp_path):
    records = create_df(spark, [(doc_id, 20) for doc_id in range(200)], RECORD_SCHEMA)
    shard_map = ShardMap(store, slots=64)
    shard_map.rebalance(records, 3)

    shard_map.write(records, str(tmp_path / "shards"))

    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    assert sorted(written_df.collect()) == sorted(
        collect_by_doc_id(shard_map.assign(records), "shard").items()
    )


def test_job_balances_bytes_across_forty_shards(spark, large_dir):
    texts = collect_by_doc_id(read_table(spark, large_dir, "documents"), "text")

    rows = jobs.shard_assignment(spark, large_dir).collect()

    shard_sizes = compute_shard_sizes(
        [row.size for row in rows], [row.shard for row in rows]
    )
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    assert sorted(shard_sizes) == list(range(40))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
    assert_contiguous_positions(rows, "slot")
