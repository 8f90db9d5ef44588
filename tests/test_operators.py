"""Tests for the skew-resistant operators against pure-Python reference implementations."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, combinations, groupby, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import baskets
from tallyhouse.operators.baskets import count_cooccurring_pairs
from tallyhouse.operators.columns import row_digest
from tallyhouse.operators.graphs import connected_components, page_rank
from tallyhouse.operators.ranks import (
    explode_range,
    median_from_ranks,
    with_global_row_number,
    compute_value_ranks,
)
from tallyhouse.operators.timelines import (
    as_of_join,
    with_previous_row_within,
    with_running_total,
    build_validity_periods,
    with_previous_row,
)
from tallyhouse.session import session_settings
from tests import brute_force
from tests.support import assert_same_rows, make_df


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs still exercise cross-partition logic."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def random_times_near_epoch(rng, count):
    """Return random timestamps on a 15-minute grid around the epoch to cover ties, hour boundaries and negative Unix times."""
    return [
        datetime(1970, 1, 1) + timedelta(minutes=15 * rng.randrange(-60, 60))
        for _ in range(count)
    ]


def test_row_digest_distinguishes_nulls_empty_strings_and_column_positions(spark):
    df = make_df(
        spark,
        "a string, b string",
        [(None, None), ("", None), (None, ""), ("x", None), (None, "x")] * 2,
    )
    assert df.select(row_digest(df)).distinct().count() == 5


@pytest.mark.parametrize("few_values", [False, True])
def test_medians_from_ranks_are_exact(spark, few_values):
    rng = Random(1)
    pool = [-1e9, -2.5, 0.0, 1.0, 1.0 + 1e-9, 1.0 + 2e-9, 7.0, 1e12]
    groups = {
        key: rng.choices(pool, k=size)
        for size, key in enumerate([None, *"abcdefghijk"])
    }
    df = make_df(
        spark,
        "key string, value double",
        [(k, v) for k, values in groups.items() for v in [*values, None]],
    )
    medians = (
        compute_value_ranks(df, ["key"], "value", few_values=few_values)
        .groupBy("key")
        .agg(median_from_ranks("value"))
    )
    assert dict(medians.collect()) == {
        key: median(values) if values else None for key, values in groups.items()
    }


def test_global_row_numbers_are_consecutive_across_partitions(spark, scratch):
    numbered = with_global_row_number(
        spark.range(1_000), [F.desc("id")], "place", scratch
    )
    assert_same_rows(numbered, [(i, 1_000 - i) for i in range(1_000)])


def test_running_total_accumulates_across_partitions(spark, scratch):
    totals = with_running_total(spark.range(100), ["id"], "id", "total", scratch)
    assert_same_rows(totals, enumerate(accumulate(range(100))))


def test_explode_range_emits_all_values_for_large_ranges(spark):
    ranges = [(7, 7), (1, 10_000), (-3, 25_000)]
    exploded = explode_range(
        make_df(spark, "low long, high long", ranges),
        F.col("low"),
        F.col("high"),
        "number",
    )
    summary = exploded.groupBy("low", "high").agg(F.count("*"), F.sum("number"))
    assert_same_rows(
        summary,
        [
            (low, high, high - low + 1, sum(range(low, high + 1)))
            for low, high in ranges
        ],
    )


def test_previous_row_is_found_across_range_partitions(spark, scratch):
    rng = Random(2)
    rows = [
        (rng.choice(["a", "a", "b", None]), time, n)
        for n, time in enumerate(random_times_near_epoch(rng, 300))
    ]
    expected = []
    for key in ("a", "b", None):
        ordered_ids = [n for _, n in sorted(row[1:] for row in rows if row[0] == key)]
        expected += pairwise([None, *ordered_ids])
    lagged = with_previous_row(
        make_df(spark, "key string, time timestamp, n int", rows),
        ["key"],
        ["time", "n"],
        scratch,
    )
    assert_same_rows(lagged.selectExpr("previous.n AS other", "n"), expected)


def test_validity_periods_track_changes_within_and_across_hours(spark):
    rng, rows, expected = Random(8), [], []
    for key, count in {"dense": 900, "sparse": 30, "single": 1, None: 200}.items():
        history = [
            (time, rng.choice(["on", "on", None]))
            for time in sorted(set(random_times_near_epoch(rng, count)))
        ]
        changes = [
            next(run) for _, run in groupby(history, key=lambda version: version[1])
        ]
        rows += [(key, *version) for version in history]
        expected += [
            (key, start, end, value)
            for (start, value), (end, _) in pairwise([*changes, (None, None)])
        ]
    versions = make_df(spark, "key string, time timestamp, value string", rows)
    assert_same_rows(
        build_validity_periods(versions, ["key"], "time", "value"), expected
    )


@pytest.mark.parametrize("minutes", [0, 15, 60, 75])
def test_previous_row_within_tolerance_is_found_across_range_partitions(
    spark, scratch, minutes
):
    tolerance = timedelta(minutes=minutes)
    rows = sorted(
        ("key", time, n)
        for n, time in enumerate(random_times_near_epoch(Random(4), 40))
    )
    timeline = make_df(spark, "key string, time timestamp, n int", rows)
    lagged = with_previous_row_within(
        timeline, ["key"], ["time", "n"], tolerance, scratch
    )
    expected = [
        (current[2], previous[2])
        for previous, current in pairwise(rows)
        if current[1] - previous[1] <= tolerance
    ]
    assert_same_rows(lagged.selectExpr("n", "previous.n AS other"), expected)


@pytest.mark.parametrize("same_instant", [False, True])
@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("minutes", [30, 60, 150])
def test_as_of_join_matches_nearest_row_within_tolerance(
    spark, scratch, minutes, forward, same_instant
):
    rng = Random(3)
    tolerance = timedelta(minutes=minutes)
    left = [
        (rng.choice(["a", "b", "c", None]), time)
        for time in [*random_times_near_epoch(rng, 300), None, None]
    ]
    right = {
        (rng.choice(["a", "b", None]), time)
        for time in [*random_times_near_epoch(rng, 40), None]
    }

    def find_nearest_time(key, time):
        candidates = [
            right_time
            for right_key, right_time in right
            if key and time and right_time and right_key == key
        ]
        time_by_gap = {
            right_time - time if forward else time - right_time: right_time
            for right_time in candidates
            if same_instant or right_time != time
        }
        return time_by_gap.get(
            min(
                (gap for gap in time_by_gap if timedelta(0) <= gap <= tolerance),
                default=None,
            )
        )

    joined = as_of_join(
        make_df(spark, "key string, asked timestamp", left),
        make_df(spark, "key string, found timestamp", right),
        ["key"],
        "asked",
        "found",
        scratch,
        within=tolerance,
        forward=forward,
        same_instant=same_instant,
    )
    assert_same_rows(
        joined, [(key, time, find_nearest_time(key, time)) for key, time in left]
    )


def test_hot_key_with_identical_timestamps_is_split_across_range_partitions(
    spark, scratch
):
    skewed_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "timestamp_seconds(0) AS time", "id"
    )
    right_df = (
        skewed_df.select("key", F.col("time").alias("offered"))
        .filter("key = 0")
        .distinct()
    )
    for result in (
        with_previous_row(skewed_df, ["key"], ["time", "id"], scratch).filter(
            "previous.id = id - 3 OR id = 0"
        ),
        as_of_join(
            skewed_df, right_df, ["key"], "time", "offered", scratch, same_instant=True
        ).filter("offered IS NOT NULL"),
    ):
        partition_sizes = (
            spark.read.parquet(*result.inputFiles()).groupBy("_range").count()
        )
        assert (
            result.count() == 3_000
            and partition_sizes.agg(F.max("count")).first()[0] < 1.6 * 9_000 / 8
        )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = Random(5).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((250, spoke) for spoke in range(200, 300)),
        (400, 400),
        (501, 500),
        (500, 501),
    ]
    expected = [
        (node, component_id)
        for node, component_id in brute_force.components(edges).items()
        if node != component_id
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a int, b int", edges)), expected
    )


@pytest.mark.parametrize(("iterations", "hub_edges"), [(0, 100), (7, 100), (3, 2)])
def test_page_rank_matches_power_iteration_with_dangling_nodes(
    spark, iterations, hub_edges
):
    rng = Random(6)
    edges = Counter((rng.randrange(8), rng.randrange(12)) for _ in range(40))
    scores = page_rank(
        spark.range(14).toDF("node"),
        make_df(
            spark,
            "source long, target long, weight long",
            [(*edge, weight) for edge, weight in edges.items()],
        ),
        iterations,
        damping=0.85,
        hub_edges=hub_edges,
    )
    assert_same_rows(
        scores, brute_force.page_rank(range(14), edges, iterations).items()
    )


@pytest.mark.parametrize(
    ("tile_size", "giants"), [(256, 8), (4, 1), (4, 3), (10, 0), (20, 1)]
)
def test_cooccurrence_counts_are_exact_regardless_of_tiling(
    spark, scratch, tile_size, giants
):
    rng = Random(7)
    sizes = [40, 35, 30, 12, 9, 5, 4, 3, 2, 1]
    items_by_basket = {
        (group, n): sorted(rng.sample(range(50), size))
        for group in "gh"
        for n, size in enumerate(sizes)
    }
    item_counts = defaultdict(Counter)
    pair_counts = Counter()
    for (group, _), items in items_by_basket.items():
        item_counts[group].update(items)
        pair_counts.update((group, *pair) for pair in combinations(items, 2))

    basket_items = [
        (*basket, item) for basket, items in items_by_basket.items() for item in items
    ]
    assert_same_rows(
        count_cooccurring_pairs(
            make_df(spark, "group string, basket int, item int", basket_items),
            scratch,
            tile_size,
            giants,
        ),
        [
            (group, a, b, n, item_counts[group][a], item_counts[group][b])
            for (group, a, b), n in pair_counts.items()
            if n > 1
        ],
    )


def test_large_disjoint_baskets_are_not_expanded_into_pairs(
    spark, scratch, monkeypatch
):
    captured_pairs = []
    original_tiled_pairs = baskets._tiled_pairs
    monkeypatch.setattr(
        baskets,
        "_tiled_pairs",
        lambda df: captured_pairs.append(original_tiled_pairs(df))
        or captured_pairs[-1],
    )
    large_baskets = spark.range(20 * 1_500).selectExpr(
        "0 AS group", "id % 20 AS basket", "id AS item"
    )
    singleton_baskets = large_baskets.withColumn("basket", -1 - F.col("item"))
    overlapping_basket = make_df(
        spark,
        "group int, basket long, item long",
        [(0, 99, 0), (0, 99, 20), (0, 99, 1)],
    )
    assert_same_rows(
        count_cooccurring_pairs(
            large_baskets.union(singleton_baskets).union(overlapping_basket), scratch
        ),
        [(0, 0, 20, 2, 3, 3)],
    )
    assert captured_pairs[0].count() == 3
