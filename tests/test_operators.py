"""Test each operator against a brute-force reference implementation in plain Python."""

import math
import random
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations, count, islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.operators import cooccurrence
from salesmart.operators.calendar_fill import fill_days
from salesmart.operators.communities import detect_communities
from salesmart.operators.components import component_roots
from salesmart.operators.gaps import find_first_free_positions
from salesmart.operators.heavy_keys import find_heavy_keys
from salesmart.operators.itemsets import find_frequent_itemsets
from salesmart.operators.joins import lookup
from salesmart.operators.numbering import fill_keys, number_rows
from salesmart.operators.ordered import running_totals, with_previous
from salesmart.operators.pagerank import basket_pagerank
from salesmart.operators.quantiles import (
    compute_distribution,
    percentile,
    with_quantile_scores,
)
from salesmart.operators.sampling import stratified_sample
from salesmart.operators.winners import earliest, latest, top_per_group
from tests.compare import assert_rows


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from space-separated column names and tuples."""

    def create_df(columns: str, rows):
        return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns.split()))

    return create_df


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def baskets(dice):
    """Many small baskets, most sharing one hot item, and several large overlapping baskets."""
    small = [{0, *dice.sample(range(40), dice.randint(0, 4))} for _ in range(200)]
    large = [set(dice.sample(range(-20, 200), size)) for size in (65, 70, 70, 130, 210)]
    return [*small, *large, {500}, {600, 601}]


def create_basket_items_df(frame, baskets):
    rows = [
        (i, item, len(basket)) for i, basket in enumerate(baskets) for item in basket
    ]
    return frame("basket item size", rows)


def count_item_pairs(baskets) -> Counter:
    return Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )


def test_latest_and_earliest_return_whole_rows_including_nulls(frame):
    df = frame(
        "id row_no city", [(1, 5, "Lima"), (1, 9, None), (1, 2, "Quito"), (2, 1, None)]
    )

    assert_rows(latest(df, "id").collect(), [(1, 9, None), (2, 1, None)])
    assert_rows(earliest(df, "id").collect(), [(1, 2, "Quito"), (2, 1, None)])


def test_top_per_group_applies_limit_before_shuffle(frame):
    df = frame("shelf value", [(value % 2, value) for value in range(9)] + [(None, 3)])

    top_df = top_per_group(df, ["shelf"], [F.desc("value")], 2, rank="rank")

    assert_rows(
        top_df.collect(), [(0, 8, 1), (0, 6, 2), (1, 7, 1), (1, 5, 2), (None, 3, 1)]
    )
    assert "2, Partial" in top_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize(
    ("how", "keys"), [("inner", 20_000), ("left", 20_001), ("left_anti", 1)]
)
def test_lookup_uses_aqe_skew_join_between_aggregations(
    spark, settings, key_type, how, keys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    key_expr = f"cast(if(id % 3 = 0, 0, id) as {key_type}) as key"
    df = spark.range(30_000, numPartitions=4).selectExpr(
        key_expr, "xxhash64(id) as load"
    )
    lookup_df = df.groupBy("key").count()

    joined_df = lookup(df, lookup_df, "key", also=F.expr("count = 1"), how=how)
    totals_df = joined_df.groupBy("key").agg(*map(F.max, joined_df.columns[1:]))

    assert len(totals_df.collect()) == keys
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hot_key", ["7", "null"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_salts_hot_key_when_aqe_skew_join_is_disabled(
    spark, settings, hot_key, how
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(12_000).selectExpr("id", f"if(id % 3 = 0, {hot_key}, id) as key")
    lookup_df = spark.range(12_000).selectExpr("int(id div 2) as key", "id as value")

    joined_df = lookup(df, lookup_df, "key", how=how).withColumn(
        "task", F.spark_partition_id()
    )

    actual = joined_df.collect()
    expected_df = df.join(lookup_df, "key", how).select(*joined_df.columns[:-1])
    assert_rows([row[:-1] for row in actual], expected_df.collect())
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 5


def test_lookup_salts_hot_key_when_compression_hides_skew_from_aqe(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(12_000, numPartitions=1).selectExpr(
        "id", "if(id < 4000, 7, id) as key"
    )
    lookup_df = spark.range(12_000).toDF("key")

    joined_df = lookup(df, lookup_df, "key", sampled=df).select(F.spark_partition_id())

    partition_sizes = Counter(joined_df.collect())
    assert partition_sizes.total() == 12_000 and max(partition_sizes.values()) < 2000


def test_number_rows_handles_dense_and_sparse_positions(frame, dice):
    dense = range(2**18 - 50, 2**18 + 50)
    sparse = (
        dice.randint(-(2**bits), 2**bits) for bits in (20, 42, 62) for _ in range(50)
    )
    positions = list({*dense, *sparse, -(2**63), 2**63 - 1})

    numbered_df = number_rows(
        frame("position", zip(positions)), "position", "key", after=2**40
    )

    assert_rows(numbered_df.collect(), enumerate(sorted(positions), start=2**40 + 1))


def test_fill_keys_preserves_existing_keys(frame):
    df = frame("key position", [(None, 30), (2, 20), (None, 10)])

    assert_rows(
        fill_keys(df, "position", "key", after=5).collect(), [(6, 10), (2, 20), (7, 30)]
    )


def test_running_totals_span_partitions_of_skewed_group(frame, dice):
    rows = [
        (dice.choice(["hot"] * 8 + ["z", None]), i, dice.randint(-5, 9))
        for i in range(200)
    ]

    totals_df = running_totals(
        frame("team at value", rows), ["value"], [F.desc("at")], ["team"]
    )

    def sum_after(team, position):
        return sum(row[2] for row in rows if row[0] == team and row[1] > position)

    expected = [(*row, sum_after(*row[:2]), sum_after(row[0], -1)) for row in rows]
    assert_rows(totals_df.collect(), expected)


@pytest.mark.parametrize(("ranges", "reach"), [(3, 1), (40, 3)])
def test_with_previous_spans_even_single_row_partitions(
    frame, settings, dice, ranges, reach
):
    settings({"spark.sql.shuffle.partitions": str(ranges)})
    rows = [(dice.choice([1, 2, 2, 2, None]), i, dice.random()) for i in range(50)]

    actual_df = with_previous(
        frame("team at value", rows), "value", ["at"], "team", reach
    )

    def previous_values(team, position):
        return [row[2] for row in reversed(rows[:position]) if row[0] == team][:reach]

    assert_rows(
        actual_df.collect(), [(*row, previous_values(*row[:2])) for row in rows]
    )


def test_percentiles_keep_ties_and_do_not_interpolate(frame, dice):
    values = {
        "many": sorted(dice.choice([7, dice.randint(0, 99)]) for _ in range(300)),
        "one": [4],
    }
    df = frame(
        "team value", [(team, value) for team in values for value in values[team]]
    )

    grouped = compute_distribution(df, "value", ["team"]).groupBy("team")
    actual_df = grouped.agg(*(percentile("value", pct) for pct in (1, 50, 99)))

    expected = [
        (
            team,
            *(
                vals[math.ceil(Fraction(len(vals) * pct, 100)) - 1]
                for pct in (1, 50, 99)
            ),
        )
        for team, vals in values.items()
    ]
    assert_rows(actual_df.collect(), expected)


def test_tied_values_get_equal_quantile_scores(frame, dice):
    values = [dice.choice([3, dice.randint(0, 30)]) for _ in range(101)]

    scored = with_quantile_scores(
        frame("value", zip(values)), {"score": F.col("value")}, levels=5
    )

    expected = [
        (value, 1 + 5 * sum(other < value for other in values) // 101)
        for value in values
    ]
    assert_rows(scored.collect(), expected)


def test_stratified_sample_is_exactly_sized_uniform_and_deterministic(spark):
    df = spark.range(50_052).selectExpr(
        "id",
        "case when id < 50000 then 'hot' when id > 50000 then 'small' end as stratum",
    )

    sample = stratified_sample(df, "id", ["stratum"], one_in=50).collect()
    repartitioned = stratified_sample(
        df.repartition(5), "id", ["stratum"], one_in=50
    ).collect()

    sizes = Counter((row.stratum, row.stratum_size, row.weight) for row in sample)
    assert sizes == {
        ("hot", 50_000, 50.0): 1000,
        ("small", 51, 25.5): 2,
        (None, 1, 1.0): 1,
    }
    bucket_counts = Counter(row.id // 10_000 for row in sample)
    assert all(150 < bucket_counts[bucket] < 250 for bucket in range(5))
    assert_rows(sample, repartitioned)


def test_finds_first_free_positions(frame, dice):
    occupied = {
        "full": set(range(1, 200)),
        "late": {90},
        "every other": set(range(1, 40, 2)),
        "most": set(dice.sample(range(1, 100), 96)),
    }
    df = frame(
        "team place",
        [(team, position) for team in occupied for position in occupied[team]],
    )

    expected = [
        (team, position)
        for team, team_positions in occupied.items()
        for position in islice((i for i in count(1) if i not in team_positions), 5)
    ]
    assert_rows(find_first_free_positions(df, ["team"], "place", 5).collect(), expected)


@pytest.mark.parametrize("heavy_rows", ["id < 100", "id >= 19900", "id % 200 = 7"])
def test_finds_heavy_key_at_threshold_regardless_of_row_distribution(spark, heavy_rows):
    df = spark.range(21_000).selectExpr(
        f"case when id >= 20000 then null when {heavy_rows} then -1 else id end as key"
    )

    assert_rows(
        find_heavy_keys(df, "key", Fraction(1, 200)).collect(), [(-1, 100, 20_000)]
    )


def test_fill_days_zero_fills_each_series_over_global_date_range(frame):
    daily_df = frame(
        "team day value", [("a", date(2024, 2, 28), 5), ("b", date(2024, 3, 1), 7)]
    )

    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    expected = [*zip("aaa", days, (5, 0, 0)), *zip("bbb", days, (0, 0, 7))]
    assert_rows(fill_days(daily_df, "day", ["team"]).collect(), expected)


def test_connected_components_of_path_star_and_cycle_graphs(frame, dice):
    path = dice.sample(range(100, 400), 300)
    cycle = [7, -3, 9]
    star = [(5000, leaf) for leaf in range(1000, 1200)]
    edges = [
        *zip(path, path[1:]),
        *star,
        *zip(cycle, cycle[1:] + cycle[:1]),
        (50, 50),
        (7, -3),
    ]

    roots_df = component_roots(frame("one other", edges))

    expected = {node: 100 for node in range(101, 400)} | {7: -3, 9: -3}
    expected |= {node: 1000 for node in [*range(1001, 1200), 5000]}
    assert_rows(roots_df.collect(), expected.items())


@pytest.mark.parametrize("threshold", [1, 3])
def test_frequent_pair_counts_are_exact_with_large_baskets(frame, baskets, threshold):
    actual_df = cooccurrence.find_frequent_pairs(
        create_basket_items_df(frame, baskets), threshold
    )

    pair_counts = count_item_pairs(baskets).items()
    assert_rows(
        actual_df.collect(), [(*pair, n) for pair, n in pair_counts if n >= threshold]
    )


def test_neighbour_counts_are_exact_with_large_baskets(frame, baskets):
    actual_df = cooccurrence.count_neighbours(create_basket_items_df(frame, baskets))

    expected = Counter(item for pair in count_item_pairs(baskets) for item in pair)
    assert_rows(actual_df.collect(), expected.items())


def test_counts_huge_basket_without_materializing_pairs(frame):
    items_df = create_basket_items_df(frame, [set(range(70_000)), {1, 2, -1}, {1, 2}])

    assert_rows(cooccurrence.find_frequent_pairs(items_df, 3).collect(), [(1, 2, 3)])
    degrees_df = cooccurrence.count_neighbours(items_df).groupBy("neighbours").count()
    assert_rows(degrees_df.collect(), [(69_999, 69_998), (70_000, 2), (2, 1)])


def test_counts_duplicate_large_baskets_without_materializing_pairs(frame):
    large = set(range(50_000))
    df = create_basket_items_df(
        frame, [large, large, set(range(40_000, 60_000)), {0, 1, 59_999}]
    )

    degrees_df = cooccurrence.count_neighbours(df).groupBy("neighbours").count()

    expected = [
        (49_999, 39_998),
        (50_000, 2),
        (59_999, 10_000),
        (19_999, 9_999),
        (20_001, 1),
    ]
    assert_rows(degrees_df.collect(), expected)


def test_detects_communities_despite_shared_hub_item(frame, dice):
    item_lists = (dice.sample(range(member % 3, 18, 3), 5) for member in range(60))
    edges = [
        (member, item, 1, 1)
        for member, ids in enumerate(item_lists)
        for item in [*ids, 99]
    ]

    actual_df = detect_communities(
        frame("member item member_weight item_weight", edges), "member", "item", 3
    )

    labels = {(row.member % 3, row.community) for row in actual_df.collect()}
    assert len(labels) == len({community for _, community in labels}) == 3


def test_finds_frequent_itemsets_of_every_size(frame, dice):
    baskets = [set(dice.sample(range(-2, 10), dice.randint(1, 5))) for _ in range(120)]
    baskets += [{0, 1, 2, 3, 4, 5, 6}] * 4 + [set(range(-2, 500))]

    actual_df = find_frequent_itemsets(
        create_basket_items_df(frame, baskets), min_baskets=5
    )

    candidates = (
        items for size in range(2, 13) for items in combinations(range(-2, 10), size)
    )
    counts = (
        (list(items), sum(map(set(items).issubset, baskets))) for items in candidates
    )
    assert_rows(actual_df.collect(), [(items, n) for items, n in counts if n >= 5])


def test_pagerank_matches_linear_system_solution(frame, baskets):
    pair_counts = count_item_pairs(baskets)
    items = sorted({item for pair in pair_counts for item in pair})
    weights = np.array(
        [[pair_counts[min(a, b), max(a, b)] for a in items] for b in items]
    )
    strength = weights.sum(axis=0)
    coefficients = np.eye(len(items)) - 0.85 * weights / strength
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(items), 0.15 / len(items))
    )

    actual_pdf = (
        basket_pagerank(create_basket_items_df(frame, baskets))
        .orderBy("item")
        .toPandas()
    )

    assert list(zip(actual_pdf["item"], actual_pdf.strength)) == list(
        zip(items, strength)
    )
    assert list(actual_pdf.score) == pytest.approx(expected_scores, rel=1e-3)
    assert actual_pdf.score.sum() == pytest.approx(1, abs=1e-9)
