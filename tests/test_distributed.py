"""Test the distributed primitives against brute-force results on both the default and hot-key paths."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from lotwatch.distributed import hot_keys, keyed
from lotwatch.distributed.components import connected_components
from lotwatch.distributed.keyed import with_new_ids
from lotwatch.distributed.ordered import (
    RunningAggregate,
    number_rows,
    with_running_aggregates,
    with_aggregates_as_of,
)
from lotwatch.distributed.quantiles import exact_share, nearest_rank, values_at_ranks
from lotwatch.distributed.sliding import sliding_percentiles
from lotwatch.distributed.throttle import throttle
from lotwatch.session import reliable_checkpoint, estimate_size_bytes, session_setting
from tests.market import NOW, values

parametrize_hot_keys = pytest.mark.parametrize("hot", [False, True])


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing, which would merge these tiny shuffles into one task and hide partition boundary bugs."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture
def dice():
    return random.Random(7)


def make_partitioned_df(spark, column_names, rows):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), column_names.split())
    ).repartition(3)


def compute_exact_quantile(numbers, quantile):
    return sorted(numbers)[
        max(math.ceil(len(numbers) * Fraction(str(quantile))), 1) - 1
    ]


def generate_edge_case_price(rng):
    return rng.choice(
        [
            rng.uniform(100, 100.01),
            rng.randrange(-3, 4) * 1.0,
            rng.gauss(0, 1e6),
            1e308,
            -5e-324,
        ]
    )


@parametrize_hot_keys
def test_percentiles_are_exact(spark, dice, hot):
    groups = {
        "hundred": [float(i) for i in range(1, 101)],
        "single": [7.0],
        "odd": [generate_edge_case_price(dice) for _ in range(3000)],
    }
    quantiles = [0, 0.07, 0.3, 0.55, 0.7, 0.9, 1]
    df = make_partitioned_df(
        spark,
        "key value",
        [(key, value) for key, group in groups.items() for value in group],
    )
    ranks = {
        f"p{index}": nearest_rank(quantile) for index, quantile in enumerate(quantiles)
    }
    result_df = values_at_ranks(df, ["key"], "value", ranks, size_as="size", hot=hot)
    assert values(result_df, "key", "size", *ranks) == [
        (
            key,
            len(group),
            *(compute_exact_quantile(group, quantile) for quantile in quantiles),
        )
        for key, group in sorted(groups.items())
    ]


def test_nearest_rank_rejects_out_of_range_quantile():
    with pytest.raises(ValueError, match="from 0 to 1"):
        nearest_rank(90)


@parametrize_hot_keys
def test_sliding_percentiles_are_exact_across_arrow_batches(spark, dice, hot):
    rows = [
        (
            dice.choice("aaabcdefg"),
            dice.randrange(-40, 40),
            dice.choice([None, generate_edge_case_price(dice)]),
            dice.random() < 0.5,
        )
        for _ in range(1500)
    ]
    expected = []
    for key, period in sorted(
        {(key, period) for key, period, _, is_requested in rows if is_requested}
    ):
        window = [
            row[2]
            for row in rows
            if row[0] == key and period - 5 < row[1] <= period and row[2] is not None
        ]
        expected += (
            [(key, period, len(window), compute_exact_quantile(window, 0.55))]
            if window
            else []
        )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "97"):
        result_df = sliding_percentiles(
            make_partitioned_df(spark, "key period value wanted", rows),
            "key",
            5,
            0.55,
            hot=hot,
        )
        assert values(result_df, "key", "period", "size", "value") == expected


@parametrize_hot_keys
@pytest.mark.parametrize("backwards", [False, True])
def test_running_totals(spark, dice, hot, backwards):
    rows = [
        (
            dice.choice("aab"),
            NOW + timedelta(seconds=dice.randrange(-500, 500, 10)),
            row_id,
        )
        for row_id in range(400)
    ]
    aggregates = {"total": RunningAggregate(F.sum, col("id"))}
    order_by = [desc(column) if backwards else column for column in ("time", "id")]
    result_df = with_running_aggregates(
        make_partitioned_df(spark, "key time id", rows),
        ["key"],
        order_by,
        aggregates,
        hot=hot,
    )

    def compute_expected_total(row):
        preceding_ids = [
            other[2]
            for other in rows
            if other[0] == row[0] and (other > row if backwards else other < row)
        ]
        return sum(preceding_ids) if preceding_ids else None

    assert values(result_df, "id", "total") == [
        (row[2], compute_expected_total(row)) for row in rows
    ]


@parametrize_hot_keys
@pytest.mark.parametrize("backwards", [False, True])
def test_as_of_aggregates_include_events_at_probe_timestamp(
    spark, dice, hot, backwards
):
    probes, events = (
        [
            (dice.choice(keys), NOW + timedelta(seconds=dice.randrange(30) * 20), i)
            for i in range(150)
        ]
        for keys in ("abc", "abd")
    )
    result_df = with_aggregates_as_of(
        make_partitioned_df(spark, "key time id", probes),
        make_partitioned_df(spark, "key time amount", events),
        ["key"],
        "time",
        {"total": RunningAggregate(F.sum, col("amount"))},
        hot=hot,
        backwards=backwards,
    )

    def compute_expected_total(key, time):
        amounts = [
            amount
            for event_key, ts, amount in events
            if event_key == key and (ts >= time if backwards else ts <= time)
        ]
        return sum(amounts) if amounts else None

    assert values(result_df, "id", "total") == [
        (probe_id, compute_expected_total(key, time)) for key, time, probe_id in probes
    ]


def test_row_numbers_are_sequential_across_partitions(spark, dice):
    rows = [(dice.choice([24, 24, 24, 1, 2]), row_id) for row_id in range(2000)]
    numbered_df = number_rows(
        make_partitioned_df(spark, "tied id", rows), [desc("tied"), "id"], "position"
    )
    actual = values(numbered_df, "position", "id")
    assert actual == [
        (position, row[1])
        for position, row in enumerate(
            sorted(rows, key=lambda row: (-row[0], row[1])), 1
        )
    ]


@parametrize_hot_keys
@pytest.mark.parametrize("seconds", [0.3, 2.5, 60])
def test_throttle_matches_sequential_implementation(spark, dice, hot, seconds):
    min_interval = timedelta(seconds=seconds)
    steps = {
        "dense": timedelta(microseconds=250_001),
        "grid": timedelta(seconds=0.5),
        "sparse": timedelta(seconds=20),
    }
    keys = dice.choices(list(steps), k=4000)
    rows = [
        (key, NOW + steps[key] * dice.randrange(-1500, 1500), row_id)
        for row_id, key in enumerate(keys)
    ]
    expected, last_emitted_at = [], {}
    for key, time, row_id in sorted(rows):
        if key not in last_emitted_at or time - last_emitted_at[key] >= min_interval:
            last_emitted_at[key] = time
            expected.append(row_id)
    throttled_df = throttle(
        make_partitioned_df(spark, "key time id", rows + rows[:500]),
        "key",
        ["time", "id"],
        min_interval,
        hot=hot,
    )
    assert values(throttled_df, "id") == sorted(expected)


def test_connected_components_on_chain_star_and_random_graphs(
    spark, dice, large_tables
):
    chain = dice.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1999, leaf) for leaf in range(1000, 1500)),
        (5000, 5000),
    ]
    edges += [
        (dice.randrange(2000, 2600), dice.randrange(2000, 2600)) for _ in range(350)
    ]
    component_by_node = defaultdict(set)
    for edge in edges:
        merged = set(edge).union(*(component_by_node[endpoint] for endpoint in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    actual = values(
        connected_components(make_partitioned_df(spark, "one other", edges)),
        "node",
        "root",
    )
    assert actual == sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [keyed.salted_join, keyed.selective_join])
def test_salted_join_matches_regular_join(
    spark, dice, monkeypatch, large_tables, join, how
):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", -1)
    facts_df = make_partitioned_df(
        spark,
        "key id",
        [(dice.choice(["a", "a", "b", "c", None]), row_id) for row_id in range(200)],
    )
    lookup_df = make_partitioned_df(
        spark, "key label", [("a", 1), ("b", 2), ("d", 3), (None, 4)]
    )
    with session_setting(spark, hot_keys.HOT_KEY_ROWS_CONF, "10"):
        expected_df = facts_df.join(lookup_df, "key", how)
        salted_df = join(facts_df, lookup_df, ["key"], how, spread_by=["id"])
    assert values(salted_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = keyed.bloom_prefilter(
        spark.range(2_000_000), spark.range(1_000_000), ["id"]
    )
    counts = dict(filtered_df.groupBy(col("id") < 1_000_000).count().collect())
    assert counts[True] == 1_000_000 and counts[False] < 3000


def test_size_estimates_do_not_compound_across_checkpoints(spark):
    df = spark.range(10, numPartitions=1)
    for _ in range(8):
        df = reliable_checkpoint(df.join(df.toDF("id"), "id"))
        assert estimate_size_bytes(df) < 2**63
    assert values(df, "id") == list(range(10))


def test_quantile_converts_to_exact_fraction_or_raises():
    assert list(map(exact_share, (0.55, 0.999999, 1 / 3))) == [
        (11, 20),
        (999_999, 1_000_000),
        (1, 3),
    ]
    with pytest.raises(ValueError, match="six decimals"):
        exact_share(0.9999999)


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    input_dfs = (
        spark.range(150_000, numPartitions=num_partitions) for num_partitions in (2, 7)
    )
    first, second = (
        values(with_new_ids(df, "new", 41, ["id"]), "id", "new") for df in input_dfs
    )
    assert first == second
    assert len({new_id for _, new_id in first if new_id > 41}) == 150_000


@pytest.mark.parametrize(
    ("hot_rows", "expected"),
    [(1000, [0, 1]), (10_000, [0]), (1_000_000, []), (0, None)],
)
def test_hot_keys_are_detected_by_row_count_or_fraction(spark, hot_rows, expected):
    row_id = col("id")
    key = when(row_id < 30_000, 0).when(row_id < 33_000, 1).otherwise(row_id)
    df = spark.range(100_000).select(key.alias("key"))
    with session_setting(spark, hot_keys.HOT_KEY_ROWS_CONF, str(hot_rows)):
        assert hot_keys.find_hot_keys("key", df) == expected


def test_skew_handling_routes_hot_keys_and_preserves_row_count(spark, monkeypatch):
    @hot_keys.handle_key_skew("key")
    def count_by_key(df, *, hot):
        return df.groupBy("key", lit(hot).alias("hot")).count()

    df = spark.range(90_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 300).alias("key")
    )
    with session_setting(spark, hot_keys.HOT_KEY_ROWS_CONF, "10000"):
        counts = values(count_by_key(df), "hot", "key", "count")
        assert [row for row in counts if row[0]] == [(True, -1, 30_000)]
        assert sum(row[2] for row in counts) == 90_000

        monkeypatch.setattr(hot_keys, "MOST_LISTED_KEYS", 0)
        assert set(values(count_by_key(df), "hot")) == {True}
