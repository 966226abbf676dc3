"""Tests for Arrow batch sizing and word tokenization."""

import pyarrow as pa

from salesmart.llm.batches import SLICE_BYTES, prepare_workers, slice_batches
from salesmart.llm.words import Words


def test_worker_batch_and_slice_sizes_are_bounded(spark):
    def measure_sizes(batches):
        for batch in batches:
            row_counts = [
                batch_slice.num_rows for batch_slice in slice_batches([batch])
            ]
            yield pa.record_batch(
                {"batch": [sum(row_counts)], "slice": [max(row_counts)]}
            )

    texts = spark.range(400, numPartitions=1).selectExpr(
        "rpad(id, 100000, 'a') as text"
    )
    prepare_workers(spark)

    sizes = texts.mapInArrow(measure_sizes, "batch long, slice long").collect()

    batch_sizes, slice_sizes = zip(*sizes, strict=True)
    assert sum(batch_sizes) == 400 and max(batch_sizes) < 100
    assert max(slice_sizes) <= SLICE_BYTES // 100_000 + 1


def test_tokenization_ignores_case_and_punctuation_and_splits_ideographs():
    words = Words(["Straße, ÉTÉ!", "", "“strasse”—été", "中文 text"])

    hashes = words.hashes().tolist()

    assert words.bounds.tolist() == [0, 2, 2, 4, 7]
    assert hashes[:2] == hashes[2:4] and len(set(hashes)) == 5


def test_word_hash_is_independent_of_position_in_long_text():
    assert len(set(Words(["eleven char " * 50_000, "char"]).hashes())) == 2
