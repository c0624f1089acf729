"""Test the generic operators against brute-force results on random data with hot keys and nulls."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, lit, sort_array

from tallymill.operators import (
    cooccurrence,
    graphs,
    joins,
    ordered,
    ranking,
    rows,
    sessions,
    summaries,
)
from tallymill.sources.folders import materialize
from tests.support import assert_rows_equal, create_df, collect_rows, settings


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that small inputs exercise cross-partition logic."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_plain_join(spark, how, nulls_match):
    details = create_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key int, detail string"
    )
    lookup = create_df(spark, [(1, 10), (3, 30), (None, 0)], "key bigint, total int")
    condition = (
        details.key.eqNullSafe(lookup.key) if nulls_match else details.key == lookup.key
    )
    expected = collect_rows(details.join(lookup, condition, how).drop(lookup.key))
    assert_rows_equal(
        joins.skew_join(details, lookup, ["key"], how, nulls_match), expected
    )


def test_adds_group_and_global_aggregates(spark):
    df = create_df(spark, [("a", 1), ("a", 2), (None, 4)], "key string, value int")
    totals_df = joins.add_group_aggregates(
        joins.add_group_aggregates(df, ["key"], own=F.sum("value")),
        [],
        all=F.sum("value"),
    )
    assert_rows_equal(totals_df, [("a", 1, 3, 7), ("a", 2, 3, 7), (None, 4, 4, 7)])


def test_running_totals_span_partitions(spark, many_ranges):
    rng = random.Random(1)
    data = [(key, rng.choice([None, -3, 0, 8])) for key in [None, *range(300)]]
    shuffled_df = create_df(spark, rng.sample(data, len(data)), "key int, amount int")
    totals = accumulate(amount or 0 for _, amount in data)
    expected = [(*row, total) for row, total in zip(data, totals)]
    assert_rows_equal(
        ordered.add_running_totals(shuffled_df, ["key"], total=col("amount")), expected
    )


def test_previous_row_keys_span_partitions(spark, many_ranges):
    data = [(group, position) for group in (None, "a", "b") for position in range(50)]
    result = ordered.add_previous_row_keys(
        create_df(spark, data[::-1], "grp string, place int"), ["grp", "place"]
    )
    assert {row[:2]: row[2] for row in collect_rows(result)} == {
        row: previous for previous, row in pairwise([None, *data])
    }


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = create_df(
        spark,
        [("hot", 1001), ("one", 1), ("none", 0), ("null", None)],
        "name string, times bigint",
    )
    repeated_df = rows.repeat_rows(df, "times", chunk=10)
    assert_rows_equal(
        repeated_df, [("one", 1, 1), *(("hot", 1001, copy) for copy in range(1, 1002))]
    )
    assert (
        summaries.get_partition_sizes(repeated_df).agg(F.max("share")).first()[0] < 0.3
    )


def test_ranking_operators_return_top_rows(spark):
    df = create_df(
        spark,
        [("a", 1), ("a", 3), ("a", 2), (None, None), (None, 0)],
        "key string, value int",
    )
    assert_rows_equal(
        ranking.get_top_n(df, ["value"], 2),
        [(1, None, None), (2, None, 0)],
        ordered=True,
    )
    assert_rows_equal(
        ranking.get_top_n_per_group(df, ["key"], [desc("value")], 1),
        [("a", 3, 1), (None, 0, 1)],
    )
    assert_rows_equal(
        ranking.greatest_per_key(df, ["key"], ["value"]), [("a", 3), (None, 0)]
    )


def test_pivot_creates_unique_column_per_value(spark):
    data = [
        ("g", "rock", 1),
        ("g", "rock", 2),
        ("g", "Rock", 4),
        ("h", "a.b `", 8),
        ("h", "", 16),
    ]
    pivoted_df = summaries.pivot_sums(
        create_df(spark, data, "key string, item string, n int"), "key", "item", ["n"]
    )
    assert pivoted_df.columns == ["key", "blank_n", "Rock_2_n", "a_b___n", "rock_n"]
    assert_rows_equal(
        materialize(pivoted_df), [("g", None, 4, None, 3), ("h", 16, None, 8, None)]
    )


def test_pivot_raises_when_max_values_exceeded(spark):
    df = create_df(
        spark, [("g", item, 1) for item in "abc"], "key string, item string, n int"
    )
    with settings(spark, {"spark.sql.pivotMaxValues": 2}), pytest.raises(
        ValueError, match="over 2 values"
    ):
        summaries.pivot_sums(df, "key", "item", ["n"])


def test_partition_sizes_include_empty_partitions(spark):
    skewed_df = spark.range(40, numPartitions=4).filter(
        "id < 10 OR id >= 20 AND id < 22 OR id >= 32"
    )
    expected = [(0, 10, 0.5, 2.0), (1, 0, 0.0, 0.0), (2, 2, 0.1, 0.4), (3, 8, 0.4, 1.6)]
    assert_rows_equal(summaries.get_partition_sizes(skewed_df), expected)


def test_sessionize_splits_on_inactivity_gap(spark):
    rng, start = random.Random(2), dt.datetime(1969, 12, 31, 23, 50)
    events, expected = [], []
    for key in ["hot"] * 30 + ["a", "b", None]:
        gaps = [rng.choice([0, 1, 59, 60]) for _ in range(rng.randint(0, 8))]
        times = [
            start + dt.timedelta(seconds=offset)
            for offset in accumulate(gaps, initial=0)
        ]
        kinds = rng.choices(["x", "y", ""], k=len(times))
        events += [(key, time, kind) for time, kind in zip(times, kinds)]
        expected.append((key, times[0], times[-1], len(times), len(set(kinds))))
        start = times[-1] + dt.timedelta(seconds=60, microseconds=1)
    events_df = create_df(
        spark,
        rng.sample(events, len(events)),
        "key string, time timestamp, kind string",
    )
    assert_rows_equal(
        sessions.sessionize(events_df, "key", "time", "kind", 60), expected
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(200), 200)
    star = [(1099, leaf) for leaf in range(1000, 1099)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    edges_df = create_df(
        spark, [*pairwise(chain), *star, *cycle], "source int, target int"
    )
    expected = [
        (node, node // 1000 * 1000)
        for node in (*range(1, 200), *range(1001, 1100), 2001, 2002)
    ]
    assert_rows_equal(graphs.connected_components(edges_df), expected)


@pytest.mark.parametrize(
    "sources", [0, 4, 7], ids=["no links", "some dead ends", "no dead ends"]
)
def test_page_rank(spark, sources):
    rng, num_nodes = random.Random(5), 7
    edges = [
        (a, b, rng.randint(1, 9))
        for a in range(sources)
        for b in rng.sample(range(num_nodes), 2)
    ]
    weights = np.zeros((num_nodes, num_nodes))
    weights[sources:] = 1
    for source, target, weight in edges:
        weights[source, target] = weight
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        scores = 0.15 / num_nodes + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    nodes_df = create_df(spark, range(num_nodes), "node int")
    result = graphs.page_rank(
        nodes_df,
        create_df(spark, edges, "source int, target int, weight int"),
        iterations=7,
    )
    assert_rows_equal(result, list(enumerate(scores.tolist())))


@pytest.mark.parametrize("groups, at_least", [(20, 1), (40, 3), (300, 5)])
def test_frequent_pairs_and_triples(spark, groups, at_least):
    rng = random.Random(groups)
    group_items = defaultdict(set)
    for group in range(groups):
        size = 60 if group < 6 else rng.randint(1, 6)
        group_items[group].update(
            rng.choices(range(30), [1 / (rank + 1) for rank in range(30)], k=size)
        )
    counts = Counter(
        itemset
        for items in group_items.values()
        for size in (1, 2, 3)
        for itemset in combinations(sorted(items), size)
    )
    df = create_df(
        spark,
        [(g, item) for g, items in group_items.items() for item in items],
        "group int, item int",
    )

    pairs = materialize(cooccurrence.find_frequent_pairs(df, at_least, tile_items=4))
    frequent = {
        itemset: count for itemset, count in counts.items() if count >= at_least
    }
    assert_rows_equal(
        pairs,
        [
            (*s, n, counts[s[:1]], counts[s[1:]])
            for s, n in frequent.items()
            if len(s) == 2
        ],
    )
    triples = cooccurrence.find_frequent_triples(df, pairs, at_least)
    sorted_triples = triples.select(sort_array(array("a", "b", "c")), "shared")
    assert_rows_equal(
        sorted_triples, [(list(s), n) for s, n in frequent.items() if len(s) == 3]
    )


def test_frequent_pairs_avoid_pair_explosion_in_large_group(spark):
    # Enumerating every pair in the large group would produce five billion rows.
    items = spark.range(100_000).withColumnRenamed("id", "item")
    large_group = items.withColumn("group", lit(-1))
    small_groups = items.withColumn("group", expr("item div 2"))
    pairs = cooccurrence.find_frequent_pairs(
        large_group.unionByName(small_groups), at_least=2
    )
    assert_rows_equal(
        pairs.groupBy(col("b") - col("a"), "shared").count(), [(1, 2, 50_000)]
    )
