"""Tests for the generic DataFrame operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursemetrics.operators.components import connected_components
from coursemetrics.operators.distribution import exact_median, histogram
from coursemetrics.operators.joins import salted_join, lookup_join, semi_join, anti_join
from coursemetrics.operators.ordered import (
    sessionise,
    with_historical_sums,
    with_preceding_aggregates,
)
from coursemetrics.operators.pagerank import pagerank
from coursemetrics.operators.ranking import last_per_key
from coursemetrics.operators.sampling import sample_per_key
from coursemetrics.operators.similar_sets import find_similar_sets
from coursemetrics.operators.skew import split_by_skew
from coursemetrics.operators.trees import tree_positions
from tests import brute_force
from tests.building import make_df
from tests.comparing import assert_rows, collect_sorted_rows

# With the low threshold the larger test groups are treated as skewed; with the high threshold none are.
parametrize_max_rows = pytest.mark.parametrize("max_rows", [10, 10_000])


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(0)
    samplers = [
        lambda: rng.gauss(0, 100),
        lambda: 50 + rng.random() / 1000,
        lambda: rng.randint(-3, 10) / 10,
        lambda: 5.0,
    ]
    return {
        key: [samplers[key % 4]() for _ in range(rng.randint(1, 30))]
        for key in range(400)
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    return make_df(spark, "key bigint, x double", [*rows, (-1, None)])


@parametrize_max_rows
def test_exact_median(groups, values, max_rows):
    expected = [(key, np.median(group)) for key, group in groups.items()]
    assert (
        collect_sorted_rows(exact_median(values, ["key"], "x", max_rows=max_rows))
        == expected
    )


@pytest.mark.parametrize("bins", [1, 10])
def test_histogram_matches_numpy(groups, values, bins):
    expected = [
        (key, bin_index, edges[bin_index], edges[bin_index + 1], counts[bin_index])
        for key, group in groups.items()
        for counts, edges in [np.histogram(group, bins)]
        for bin_index in range(bins)
    ]
    assert collect_sorted_rows(histogram(values, ["key"], "x", bins)) == expected


def test_last_per_key_returns_entire_last_row(spark):
    df = make_df(
        spark,
        "key int, place int, grade string",
        [(1, 1, "80"), (1, 2, None), (None, 1, "a"), (None, None, "b")],
    )
    assert_rows(
        last_per_key(df, ["key"], ["place"], n=F.count("*")),
        [(1, 2, None, 2), (None, 1, "a", 2)],
    )


def test_joins_are_null_safe_except_salted_join(spark):
    df = make_df(spark, "key int, x int", [(1, 1), (1, 2), (None, 3), (2, 4)])
    lookup_df = make_df(spark, "key int, y string", [(1, "one"), (None, "none")])
    assert_rows(
        lookup_join(df, lookup_df, ["key"], "left"),
        [(1, 1, "one"), (1, 2, "one"), (None, 3, "none"), (2, 4, None)],
    )
    assert_rows(semi_join(df, lookup_df, ["key"]), [(1, 1), (1, 2), (None, 3)])
    assert_rows(anti_join(df, lookup_df, ["key"]), [(2, 4)])
    assert_rows(
        salted_join(lookup_df, df, ["key"], spread_by="x"),
        [(1, "one", 1), (1, "one", 2)],
    )


@pytest.mark.parametrize(
    "key",
    [
        "nullif(string(n), '0')",
        "if(n = 0, NULL, struct(n, nullif(n, 1)))",
        # The first two timestamps have the same local time in the session time zone (DST overlap).
        "timestamp_seconds(1762056000 + 3600 * n)",
    ],
)
def test_split_by_skew_supports_any_key_type(spark, key):
    df = (
        spark.range(60)
        .selectExpr("id", "if(id < 40, id % 2, id) AS n")
        .selectExpr("id", f"{key} AS key")
    )
    unskewed_df, skewed_df = split_by_skew(df, ["key"], max_rows=10)
    assert_rows(skewed_df.select("id"), [(n,) for n in range(40)])
    assert_rows(unskewed_df.select("id"), [(n,) for n in range(40, 60)])


@parametrize_max_rows
def test_with_preceding_aggregates(spark, max_rows):
    rng = random.Random(1)
    group_sizes = {0: 40, None: 40, 2: 5}
    rows = [
        (key, time, rng.choice([None, 1, 5]))
        for key in group_sizes
        for time in rng.sample(range(200), group_sizes[key])
    ]
    result = with_preceding_aggregates(
        make_df(spark, "key int, time int, x int", rows),
        ["key"],
        ["time"],
        F.expr("time DIV 10"),
        sums={"total": F.col("x")},
        latest={"five": F.expr("if(x = 5, struct(time), NULL)")},
        max_rows=max_rows,
    )
    expected = []
    for key, time, _ in rows:
        preceding = [row for row in rows if row[0] == key and row[1] < time]
        expected.append(
            (
                key,
                time,
                sum(x or 0 for *_, x in preceding),
                max((t for _, t, x in preceding if x == 5), default=None),
            )
        )
    assert_rows(result.select("key", "time", "total", "five.time"), expected)


@parametrize_max_rows
def test_session_gap_threshold_is_inclusive(spark, max_rows):
    df = make_df(
        spark,
        "key int, time int",
        [(0, time) for time in (1, 11, 21, 32, 39, 49, 500)] * 2 + [(1, 25)],
    )
    result = sessionise(
        df, ["key"], "time", 10, [F.max("time"), F.count("*")], max_rows
    )
    assert_rows(
        result, [(0, 1, 21, 3), (0, 32, 49, 3), (0, 500, 500, 1), (1, 25, 25, 1)]
    )


def test_sessionise_bounds_partition_size_regardless_of_shuffle_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    df = session.range(600_000).selectExpr("id % 5000 AS key", "id AS time")
    result = sessionise(df, ["key"], "time", 10, [F.count("*")])
    partition_sizes = Counter(
        result.select(F.spark_partition_id()).toArrow()[0].to_pylist()
    )
    assert (
        partition_sizes.total() == 600_000 and max(partition_sizes.values()) <= 250_000
    )


def test_historical_sums_exclude_current_time_bucket(spark):
    events_df = make_df(
        spark,
        "key int, time int, x int",
        [(1, 9, 1), (1, 10, 10), (1, 25, 100), (2, 1, 1000)],
    )
    df = make_df(
        spark, "key int, time int", [(1, 9), (1, 10), (1, 19), (1, 99), (3, 99)]
    )
    result = with_historical_sums(
        df, events_df, ["key"], {"total": F.col("x")}, step=10
    )
    assert_rows(result, [(1, 9, 0), (1, 10, 1), (1, 19, 1), (1, 99, 111), (3, 99, 0)])


def test_sampling_is_uniform_and_deterministic_with_duplicate_rows(spark):
    df = make_df(
        spark,
        "key int, x int",
        [(key, x) for key in range(2000) for x in [0] * 12 + [1] * 4 + [2, 3, 4, 5]],
    )
    sample = collect_sorted_rows(sample_per_key(df, ["key"], 5, seed=7))
    assert set(Counter(key for key, _ in sample).values()) == {5}
    value_counts = Counter(x for _, x in sample)
    assert [value_counts[x] for x in range(6)] == pytest.approx(
        [6000, 2000, 500, 500, 500, 500], abs=100
    )
    assert sample == collect_sorted_rows(
        sample_per_key(df.repartition(7), ["key"], 5, seed=7)
    )
    assert sample != collect_sorted_rows(sample_per_key(df, ["key"], 5, seed=8))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_find_similar_sets_returns_all_matching_pairs(spark, threshold):
    rng = random.Random(2)
    sets = {
        set_id: {"common", *map(str, rng.sample(range(14), rng.randint(0, 10)))}
        for set_id in range(80)
    }
    members_df = make_df(
        spark,
        "set bigint, element string",
        [(set_id, element) for set_id in sets for element in sets[set_id]] * 2,
    )
    assert_rows(
        find_similar_sets(members_df, threshold),
        brute_force.similar_pairs(sets, threshold),
    )


def test_find_similar_sets_estimates_jaccard_for_large_sets(spark):
    members_df = spark.range(30_000).selectExpr(
        "stack(2, 1, id, 2, id + 5000) AS (set, element)"
    )
    assert_rows(
        find_similar_sets(members_df, 0.5),
        [(1, 2, 30_000, 30_000, 25 / 35)],
        tolerance=0.06,
    )


@parametrize_max_rows
def test_tree_positions(spark, max_rows):
    rng = random.Random(3)
    chain = {node: node - 1 for node in range(1, 34)}
    random_branches = {node: rng.randint(1, node - 1) for node in range(34, 80)}
    cycles = {
        100: 101,
        101: 100,
        102: 100,
        110: 111,
        111: 112,
        112: 110,
        120: 120,
        121: 120,
    }
    forests = {1: chain | random_branches | cycles, 2: {1: 1, 2: 1, 3: 50}}
    nodes_df = make_df(
        spark,
        "key bigint, node bigint, parent bigint",
        [(key, *edge) for key in forests for edge in forests[key].items()],
    )
    expected = [
        (key, *row)
        for key, parents in forests.items()
        for row in brute_force.tree_positions(parents)
    ]
    assert_rows(tree_positions(nodes_df, ["key"], max_rows), expected)


@parametrize_max_rows
def test_pagerank(spark, max_rows):
    rng = random.Random(4)
    pairs = rng.sample(list(itertools.permutations("abcdefghijkl", 2)), 25)
    graphs = {
        1: {pair: rng.randint(1, 4) for pair in [*pairs, ("a", "sink")]},
        2: {("a", "b"): 1},
    }
    rows = [
        (key, *pair, weight)
        for key, edges in graphs.items()
        for pair, weight in edges.items()
    ]
    edges_df = make_df(
        spark, "key bigint, source string, target string, weight bigint", rows
    )
    expected = [
        (key, *row)
        for key, graph in graphs.items()
        for row in brute_force.pagerank(graph, 0.85)
    ]
    assert_rows(
        pagerank(edges_df, ["key"], max_rows=max_rows), expected, tolerance=1e-8
    )


@parametrize_max_rows
def test_connected_components(spark, max_rows):
    nodes = [f"n{i:02d}" for i in range(60)]
    random.Random(5).shuffle(nodes)
    components = [
        (1, nodes[:40]),
        (1, [*nodes[40:58], nodes[40]]),
        (1, nodes[58:]),
        (2, nodes[38:42]),
    ]
    edges_df = make_df(
        spark,
        "key bigint, source string, target string",
        [
            (key, *pair)
            for key, component in components
            for pair in itertools.pairwise(component)
        ],
    )
    assert_rows(
        connected_components(edges_df, ["key"], max_rows),
        [
            (key, node, min(component))
            for key, component in components
            for node in set(component)
        ],
    )
