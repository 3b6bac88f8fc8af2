"""Tests that the skew-handling primitives bound per-task work without changing results."""

import random
from statistics import fmean, median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, lag, last, lead

from fleetring.operators.baselines import clipped_baselines
from fleetring.scale import intervals, scans
from fleetring.scale.blocks import (
    MAX_BLOCK_ROWS,
    MAX_BROADCAST_SPLITS,
    Blocks,
    compute_max_block_rows,
)
from fleetring.scale.components import find_connected_components
from fleetring.scale.joins import as_of, salted_join
from fleetring.scale.medians import describe_groups
from fleetring.scale.numbering import add_row_numbers
from tests.brute_force.basics import group_by
from tests.comparing import POINTS_SCHEMA, assert_same_rows, make_df, collect_rows
from tests.conftest import TINY_BLOCK_ROWS

SCHEMA = "key string, at bigint, id bigint, value bigint"


@pytest.fixture(scope="module")
def skewed():
    """Return rows with skewed keys: uniform, bursty with an outlier, single-timestamp, null and low-volume."""
    rng = random.Random(3)
    key_times = [("steady", rng.randrange(10**9)) for _ in range(600)]
    key_times += [("burst", rng.randrange(300)) for _ in range(400)] + [
        ("burst", -(10**15))
    ]
    key_times += [("tied", 7)] * 300 + [(None, rng.randrange(500)) for _ in range(200)]
    key_times += [(f"small {n % 40}", rng.randrange(100)) for n in range(300)]
    return [
        (*key_time, n, rng.choice([None, rng.randrange(-50, 50)]))
        for n, key_time in enumerate(key_times)
    ]


def test_no_block_exceeds_row_limit(crowded_spark, skewed):
    df = make_df(crowded_spark, skewed, SCHEMA)
    blocks = Blocks.measure(df, ["key"], ["at", "id"])
    block_sizes_df = (
        blocks.assign(df, ["key"], ["at", "id"]).groupBy("key", *blocks.columns).count()
    )
    assert max(row[-1] for row in collect_rows(block_sizes_df)) <= TINY_BLOCK_ROWS
    assert block_sizes_df.filter("key LIKE 'small%'").count() == 40


def test_hot_key_is_split_with_default_config(spark):
    n_rows = 3 * MAX_BLOCK_ROWS + 30
    df = spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id AS at"
    )
    blocks = Blocks.measure(df, ["key"], ["at"])
    block_sizes_df = (
        blocks.assign(df, ["key"], ["at"]).groupBy("key", *blocks.columns).count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < n_rows / 100


@pytest.mark.parametrize("n_rows", [10**6, 10**9, 10**12])
def test_block_size_and_split_count_are_bounded(n_rows):
    max_block_rows = compute_max_block_rows(n_rows, n_cores=4000)
    assert max_block_rows <= 10**6 and n_rows / max_block_rows <= MAX_BROADCAST_SPLITS


def test_scan_matches_native_window_functions(either_spark, skewed):
    df = make_df(either_spark, skewed, SCHEMA)
    window = Window.partitionBy("key").orderBy("at", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    cases = {
        "a": (scans.previous("value"), lag("value").over(window)),
        "b": (scans.next_value("value"), lead("value").over(window)),
        "c": (scans.last_seen("value"), last("value", True).over(window)),
        "d": (
            scans.last_seen("value", strictly=True),
            last("value", True).over(preceding),
        ),
        "e": (scans.next_non_null("value"), first("value", True).over(following)),
        "f": (scans.running_aggregate(F.sum, "value"), F.sum("value").over(window)),
        "g": (
            scans.running_aggregate(F.max, "value", strictly=True),
            F.max("value").over(preceding),
        ),
        "h": (
            scans.group_aggregate(F.sum, "value"),
            F.sum("value").over(Window.partitionBy("key")),
        ),
    }
    blocks = Blocks.measure(df, ["key"], ["at", "id"])
    # Split points must also work for rows they were not computed from.
    df = df.union(
        df.filter("id % 5 = 0").selectExpr("key", "at + id % 3 - 1", "-id - 1", "value")
    )
    scan_cols, window_cols = (
        {name: case[i] for name, case in cases.items()} for i in (0, 1)
    )
    assert_same_rows(
        scans.scan(df, ["key"], ["at", "id"], blocks, **scan_cols),
        df.withColumns(window_cols),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(crowded_spark, skewed, how):
    df = make_df(crowded_spark, skewed, SCHEMA)
    lookup_rows = [("steady", 1), ("steady", 2), ("small 3", 3), (None, 4)]
    lookup_df = make_df(crowded_spark, lookup_rows, "key string, n int")
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how, salt_by="id"),
        df.join(lookup_df, "key", how),
    )


def test_as_of_join_finds_previous_and_next_rows(either_spark, skewed):
    right_rows = sorted({row[:2] for row in skewed[::7] if row[0]})
    left_df = make_df(either_spark, skewed, SCHEMA)
    joined_df = as_of(
        left_df,
        make_df(either_spark, right_rows, "key string, at bigint"),
        ["key"],
        "at",
    )
    expected = [
        (
            row_id,
            max((t for k, t in right_rows if k == key and t < at), default=None),
            min((t for k, t in right_rows if k == key and t >= at), default=None),
        )
        for key, at, row_id, _ in skewed
    ]
    assert_same_rows(
        joined_df.select("id", col("before.at").alias("before"), "after.at"), expected
    )


def test_range_statistics_use_few_partial_aggregates_for_long_ranges(either_spark):
    rng = random.Random(4)
    points = [("a", ts, rng.random()) for ts in sorted(rng.sample(range(10**6), 5000))]
    ranges = [("a", n, *sorted(rng.sample(range(10**6), 2))) for n in range(60)]
    points_df = make_df(either_spark, points, "key string, ts timestamp, value double")
    ranges_df = make_df(
        either_spark, ranges, "key string, id int, range_from bigint, range_to bigint"
    )
    partials_df = intervals.compute_range_statistics(
        ranges_df,
        points_df,
        ["key"],
        ["key"],
        Blocks.measure(points_df, ["key"], ["ts"]),
    )
    actual = collect_rows(
        partials_df.groupBy("id").agg(*intervals.merge_range_statistics(), count("*"))
    )

    expected = []
    for _, range_id, start, end in ranges:
        values = [value for _, ts, value in points if start <= ts < end]
        previous_value = [None, *(value for _, ts, value in points if ts < start)][-1]
        expected.append(
            (
                range_id,
                len(values),
                fmean(values),
                min(values),
                max(values),
                previous_value,
            )
        )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(row[-1] for row in actual) < 130 < max(row[1] for row in actual) / 10


def test_medians_are_exact(either_spark, skewed):
    actual = describe_groups(
        make_df(either_spark, skewed, SCHEMA), ["key"], col("value") / 4
    )
    groups = group_by((row for row in skewed if row[3] is not None), lambda row: row[0])
    values_by_key = {key: [row[3] / 4 for row in rows] for key, rows in groups.items()}
    expected = [
        (key, len(v), min(v), max(v), fmean(v), median(v))
        for key, v in values_by_key.items()
    ]
    assert_same_rows(actual, expected)


def test_multi_pass_clipping_matches_single_task_clipping(spark, crowded_spark):
    rng = random.Random(12)
    points = [
        (name, "env", "temp", "C", ts, rng.paretovariate(2))
        for name in "ab"
        for ts in range(300)
    ]
    points += [
        ("few values", "env", "temp", "C", ts, float(ts % 7 + 99 * (ts == 5)))
        for ts in range(300)
    ]
    single_task_rows, multi_pass_rows = (
        collect_rows(clipped_baselines(df, Blocks.measure(df, ["devname"], ["ts"])))
        for df in (
            make_df(session, points, POINTS_SCHEMA)
            for session in (spark, crowded_spark)
        )
    )
    assert_same_rows(multi_pass_rows, single_task_rows)
    assert max(row[6] for row in single_task_rows) > 3


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = add_row_numbers(
        session.range(1000).repartition(5), [desc("id")], "number"
    )
    assert_same_rows(numbered_df, [(n, 1000 - n) for n in range(1000)])


def test_finds_connected_components_of_path_and_star_graphs(either_spark):
    path_nodes = random.Random(5).sample(range(1000, 1300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:])] + [
        (999, n) for n in range(100)
    ]
    expected = [(n, 1000) for n in path_nodes if n > 1000] + [
        (n, 0) for n in [999, *range(1, 100)]
    ]
    assert_same_rows(
        find_connected_components(
            make_df(either_spark, edges, "high bigint, low bigint")
        ),
        expected,
    )
