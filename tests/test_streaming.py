"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from salesmart.sources.landing import (
    CSV_RECORDS,
    STATUS_CHANGES,
    landed_table,
    stream_landed,
)
from salesmart.sources.layouts import ORDER_ITEMS, ORDERS
from salesmart.storage.ranges import RANGE_BITS
from salesmart.storage.store import Table
from salesmart.streaming import jobs
from salesmart.streaming.sink import (
    BATCHES_PER_COMPACTION,
    run_available_now,
    store_sink,
)
from tests.compare import assert_matches_statement, assert_rows
from tests.shops import LANDED_TABLES, Shop, write_landed_file, build_messy_shop

pytestmark = pytest.mark.side_by_side

ITEM_ROWS = landed_table(ORDER_ITEMS)
ORDER_ROWS = landed_table(ORDERS)
SEEN_ORDERS_TABLE = Table("seen", {"order_id": "bigint"})


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch is committed to the sink but before it is checkpointed."""
    commits = (
        path for path in output_dir.glob("**/progress/commits/*") if path.name.isdigit()
    )
    last_commit = max(commits, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streamed", "in_day_order"),
    [
        (jobs.stream_csv_ingest, [CSV_RECORDS], False),
        (jobs.stream_fact_load, [ITEM_ROWS], False),
        (jobs.stream_order_upsert, [ORDER_ROWS], False),
        (jobs.stream_monthly_revenue, [ORDER_ROWS], False),
        (jobs.stream_status_counts, [STATUS_CHANGES], False),
        (jobs.stream_trending_products, [ITEM_ROWS], True),
        (jobs.stream_order_item_match, [ITEM_ROWS, ORDER_ROWS], True),
    ],
)
def test_result_is_unaffected_by_batching_restart_and_replay(
    spark, tmp_path, job, streamed, in_day_order
):
    shop = build_messy_shop(seed=2)
    data_dir = str(tmp_path / "in")
    output_dir = tmp_path / "out"
    for table in LANDED_TABLES:
        if table not in streamed:
            write_landed_file(data_dir, table, shop.rows[table.name])

    def write_input_chunk(index: int) -> None:
        for table in streamed:
            rows = random.Random(0).sample(
                shop.rows[table.name], len(shop.rows[table.name])
            )
            if in_day_order:
                rows.sort(key=lambda row: str(row["load_date"]))
            write_landed_file(
                data_dir,
                table,
                rows[index * len(rows) // 3 : (index + 1) * len(rows) // 3],
            )

    write_input_chunk(0)
    write_input_chunk(1)
    job(spark, data_dir, str(output_dir), files_per_batch=1)
    remove_last_checkpoint_commit(output_dir)
    write_input_chunk(2)

    assert_matches_statement(job(spark, data_dir, str(output_dir)), job, data_dir)


def test_partially_failed_batch_is_applied_exactly_once(spark, store, tmp_path):
    shop, failures = Shop(), [InterruptedError()]
    for order_id in (1, 2):
        write_landed_file(tmp_path, ORDER_ROWS, [shop.order(order_id)])

    def append_and_fail_once(txn, batch):
        txn.append(SEEN_ORDERS_TABLE, batch)
        if batch.first().order_id == 2 and failures:
            raise failures.pop()

    orders = stream_landed(spark, str(tmp_path), ORDER_ROWS, files_per_batch=1)
    with pytest.raises(StreamingQueryException):
        run_available_now(store_sink(orders, store, append_and_fail_once))
    assert_rows(store.read(SEEN_ORDERS_TABLE).collect(), [(1,)])

    run_available_now(store_sink(orders, store, append_and_fail_once))
    assert_rows(store.read(SEEN_ORDERS_TABLE).collect(), [(1,), (2,)])

    shutil.rmtree(f"{store.root}/progress")
    with pytest.raises(FileNotFoundError):
        store_sink(orders, store, append_and_fail_once)


def test_long_running_stream_compacts_tables(spark, store, tmp_path):
    shop = Shop()
    for order_id in range(BATCHES_PER_COMPACTION + 1):
        write_landed_file(tmp_path, ORDER_ROWS, [shop.order(order_id)])

    orders = stream_landed(spark, str(tmp_path), ORDER_ROWS, files_per_batch=1)
    run_available_now(
        store_sink(
            orders, store, lambda txn, batch: txn.append(SEEN_ORDERS_TABLE, batch)
        )
    )

    assert len(store.snapshot().paths(SEEN_ORDERS_TABLE)) == 2
    assert_rows(
        store.read(SEEN_ORDERS_TABLE).collect(), zip(range(BATCHES_PER_COMPACTION + 1))
    )


def test_item_stays_pending_until_order_stream_passes_join_window(spark, tmp_path):
    shop, data_dir = Shop(), str(tmp_path / "in")

    def run_and_get_matches() -> list:
        result = jobs.stream_order_item_match(
            spark, data_dir, str(tmp_path), settled_only=True
        )
        return result.select("order_id", "wait_days").collect()

    items = [shop.item(order_id, load_date="2024-01-01") for order_id in (1, 2)]
    write_landed_file(
        data_dir, ITEM_ROWS, [*items, shop.item(3, load_date="2024-06-01")]
    )
    write_landed_file(data_dir, ORDER_ROWS, [shop.order(9, load_date="2024-01-08")])
    assert run_and_get_matches() == []

    orders = [
        shop.order(1, load_date="2024-01-08"),
        shop.order(2, load_date="2024-01-09"),
    ]
    write_landed_file(data_dir, ORDER_ROWS, orders)
    assert_rows(run_and_get_matches(), [(1, 7), (2, None)])


def test_later_run_matches_previously_unmatched_item(spark, tmp_path):
    shop, data_dir = Shop(), str(tmp_path / "in")

    def run_and_get_wait_days() -> list:
        result = jobs.stream_order_item_match(spark, data_dir, str(tmp_path))
        return [row.wait_days for row in result.collect()]

    write_landed_file(data_dir, ITEM_ROWS, [shop.item(1, load_date="2024-01-01")])
    write_landed_file(data_dir, ORDER_ROWS, [])
    assert run_and_get_wait_days() == [None]

    write_landed_file(data_dir, ORDER_ROWS, [shop.order(1, load_date="2024-01-02")])
    assert run_and_get_wait_days() == [1]

    write_landed_file(data_dir, ORDER_ROWS, [shop.order(1, load_date="2023-12-01")])
    with pytest.raises(StreamingQueryException, match="32 days out of order"):
        run_and_get_wait_days()


@pytest.mark.parametrize(
    "job",
    [jobs.stream_order_upsert, jobs.stream_monthly_revenue, jobs.stream_fact_load],
)
def test_small_batch_reads_only_matching_id_range_partition(spark, tmp_path, job):
    shop, output_dir = Shop(), tmp_path / "out"
    shop.customer(1)
    shop.product(1)
    order_ids = [(i // 50 << RANGE_BITS) + i % 50 for i in range(600)]
    for order_id in order_ids:
        shop.order(order_id)
        shop.item(order_id)
    data_dir = shop.land(tmp_path / "in")
    job(spark, data_dir, str(output_dir))
    if job is jobs.stream_fact_load:
        write_landed_file(
            data_dir, ITEM_ROWS, [shop.item(oid) for oid in order_ids[150:160]]
        )
    else:
        order_updates = [
            shop.order(oid, status="returned") for oid in order_ids[150:160]
        ]
        write_landed_file(data_dir, ORDER_ROWS, order_updates)
    data_files = output_dir.glob("**/id_range=*/*.parquet")
    backups = {
        path: path.read_bytes()
        for path in data_files
        if path.parent.name != "id_range=3"
    }

    # Corrupt all other ID range partitions during the batch so that reading them would fail.
    for path in backups:
        path.write_text("made up damage")
    job(spark, data_dir, str(output_dir))
    for path, content in backups.items():
        path.write_bytes(content)

    assert len(backups) >= 11
    assert_matches_statement(job(spark, data_dir, str(output_dir)), job, data_dir)
