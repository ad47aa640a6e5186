"""Tests that compare the skew-handling operators with naive reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from homefeed.operators import joins
from homefeed.operators.components import connected_components, links_by_shared_key
from homefeed.operators.quantiles import (
    exact_quantiles,
    interpolated_quantile,
    nearest_rank,
)
from homefeed.operators.running import (
    count_before,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
    with_running_aggregates_by_rank,
)
from tests.compare import assert_rows


@pytest.fixture
def draw():
    return random.Random(3)


def test_running_aggregates_span_slices(spark, draw):
    rows = [
        (draw.choice("aaab"), draw.randint(-60, 60), draw.randint(0, 999))
        for _ in range(200)
    ]
    value = F.col("value")
    result = with_running_aggregates(
        spark.createDataFrame(rows, "key string, place bigint, value int"),
        ["key"],
        F.col("place"),
        slice_width=7,
        values={
            "most": max_before(value),
            "earlier": count_before(),
            "least": min_after(value),
        },
    )

    def build_expected_row(key, position, value):
        before = [v for k, p, v in rows if k == key and p < position]
        after = [v for k, p, v in rows if k == key and p > position]
        return (
            key,
            position,
            value,
            max(before, default=None),
            len(before),
            min(after, default=None),
        )

    assert_rows(result, [build_expected_row(*row) for row in rows])


def test_quantiles_are_exact_for_skewed_dense_and_extreme_values(spark, draw):
    groups = {
        "hot": [5.0] * 300 + [draw.uniform(0, 10) for _ in range(50)],
        "dense": [1e6 + draw.random() for _ in range(301)],
        "wide": [-1e300, -2.0, -1e-12, 0.0, 1e-12, 3.0, 1e300],
        None: [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result = exact_quantiles(
        spark.createDataFrame([*rows, ("blank", None)], "key string, value double"),
        ["key"],
        {"q1": interpolated_quantile("value", 0.25), "p90": nearest_rank("value", 90)},
    )
    assert_rows(
        result,
        [
            (
                key,
                float(np.quantile(values, 0.25)),
                sorted(values)[-(-9 * len(values) // 10) - 1],
            )
            for key, values in groups.items()
        ],
    )


def test_connected_components_handle_long_chains_and_hot_keys(spark, draw):
    chain = draw.sample(range(100), 100)
    members = [(f"link {n}", node) for n in range(99) for node in chain[n : n + 2]]
    members += [("crowd", node) for node in range(1000, 4000)] * 2
    members += [("pair", 500), ("pair", 501), ("alone", 600)]
    edges = links_by_shared_key(spark.createDataFrame(members, "key string, node int"))
    assert edges.count() <= len(set(members))
    groups = (range(100), range(1000, 4000), range(500, 502))
    assert_rows(
        connected_components(edges), [(n, group[0]) for group in groups for n in group]
    )


def test_salted_joins_and_group_aggregates_preserve_all_rows(spark, draw):
    rows = [(draw.choice("aaaabc"), number) for number in range(500)]
    df = spark.createDataFrame(rows, "key string, number int")
    labels = {"a": "hot", "b": "cold"}
    lookup = spark.createDataFrame(list(labels.items()), "key string, label string")
    assert_rows(
        joins.join_salted(df, lookup, ["key"], "number", "left"),
        [(key, number, labels.get(key)) for key, number in rows],
    )

    sums = defaultdict(int)
    for key, number in rows:
        sums[key] += number
    totals = joins.with_group_aggregates(
        df, ["key"], "number", {"sum": (F.sum, F.col("number"))}
    )
    assert_rows(totals, [(key, number, sums[key]) for key, number in rows])


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("", 2)], "key string, a int")
    right = spark.createDataFrame([(None, 3)], "key string, b int")
    assert_rows(
        joins.join_null_safe(left, right, ["key"], "left"),
        [(None, 1, 3), ("", 2, None)],
    )


def test_broadcast_hint_is_applied_only_within_size_limit(spark):
    df = spark.range(100)
    assert joins.broadcast_if_small(df, limit=100) is df
    assert joins.broadcast_if_small(df, limit=10_000) is not df


def test_running_sums_by_rank_span_slices_of_skewed_values(spark, draw):
    rows = [(draw.choice("aab"), draw.choice((0, 0, 0, 10**12)), n) for n in range(300)]
    df = spark.createDataFrame(rows, "key string, position bigint, n int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = with_running_aggregates_by_rank(
            df, ["key"], ["position", "n"], {"before": sum_before(F.col("n"))}
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows(
        result,
        [(*row, sum(o[2] for o in rows if o[0] == row[0] and o < row)) for row in rows],
    )
