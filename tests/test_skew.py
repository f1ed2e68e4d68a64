"""Test that each skew-aware operator returns the same rows as the standard window or join it replaces."""

from __future__ import annotations

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterline.functions.clock import period_index
from meterline.operators.sequences import (
    exact_median,
    find_consecutive_runs,
    with_lag,
    with_rank,
)
from meterline.operators.skew import (
    MAX_BROADCAST_SETTING,
    SaltBuckets,
    join_lookup,
    with_group_aggregate,
)
from meterline.sources.schemas import LONG, TEXT, schema
from meterline.sources.tables import create_local_df
from tests.comparison import assert_same_rows, collect_sorted
from tests.sessions import get_executed_plan


def ordered_window():
    return Window.partitionBy("key").orderBy("step")


@pytest.fixture
def rows(large):
    """Return a DataFrame skewed toward one key, with gaps in `step` so some chunks are empty or have a single row."""
    rng = random.Random(3)
    row_counts = {"hot": 200, "pair": 2, "single": 1, "sparse": 25}
    input_rows = [
        (key, step, rng.choice((1, 1, 1, 2, 5)))
        for key in row_counts
        for step in rng.sample(range(400), row_counts[key])
    ]
    return create_local_df(large, input_rows, schema(key=TEXT, step=LONG, value=LONG))


def test_only_hot_keys_are_salted_and_spread_across_buckets(rows):
    salt_buckets = SaltBuckets.measure(rows, "key")
    assert salt_buckets.counts == {"hot": 10, "sparse": 2}
    assert (
        salt_buckets.deal(rows)
        .groupBy("key", "lane")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 40
    )


def test_number_of_salted_keys_is_not_capped(large):
    salt_buckets = SaltBuckets.measure(
        large.range(12_000 * 30).selectExpr("string(id div 30) AS key"), "key"
    )
    assert salt_buckets.counts == dict.fromkeys(map(str, range(12_000)), 2)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("bound", [0, 2**20])
def test_lookup_is_broadcast_only_within_threshold(large, rows, how, bound):
    large.conf.set(MAX_BROADCAST_SETTING, bound)
    lookup_df = create_local_df(
        large,
        [("hot", "a"), ("hot", "b"), ("pair", "c"), (None, "d")],
        schema(key=TEXT, note=TEXT),
    )
    result_df = join_lookup(rows, lookup_df, ["key"], how)
    assert ("SortMergeJoin" in get_executed_plan(result_df)) == (bound == 0)
    assert collect_sorted(result_df) == collect_sorted(rows.join(lookup_df, "key", how))


def test_group_aggregate(rows):
    result_df = with_group_aggregate(rows, "key", "all", F.col("value"), F.sum)
    expected_df = rows.withColumn("all", F.sum("value").over(Window.partitionBy("key")))
    assert collect_sorted(result_df, *expected_df.columns) == collect_sorted(
        expected_df
    )


def test_rank(rows):
    rank_columns = {
        "rank": F.row_number().over(ordered_window()),
        "rank_end": F.count("*").over(Window.partitionBy("key")),
    }
    expected_df = rows.withColumns(rank_columns)
    assert collect_sorted(
        with_rank(rows, ["key"], ["step"]), *expected_df.columns
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize("column", ["step", "value"])
def test_median(rows, column):
    assert collect_sorted(exact_median(rows, ["key"], column)) == collect_sorted(
        rows.groupBy("key").agg(F.median(column))
    )


@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_lag(rows, chunk):
    result_df = with_lag(
        rows, ["key"], ["step"], period_index("step", chunk), F.col("value")
    )
    assert collect_sorted(result_df) == collect_sorted(
        rows.withColumn("previous", F.lag("value").over(ordered_window()))
    )


@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_consecutive_runs(rows, chunk):
    runs = [
        (*group_key, [row[1] for row in run])
        for group_key, run in groupby(
            collect_sorted(rows), lambda row: (row[0], row[2])
        )
    ]
    next_starts = [
        next_run[2][0] if next_run[0] == run[0] else None
        for run, next_run in zip(runs, runs[1:])
    ]
    expected = [
        (*run[:2], run[2][0], end, len(run[2]))
        for run, end in zip(runs, [*next_starts, None], strict=True)
    ]
    assert_same_rows(
        collect_sorted(
            find_consecutive_runs(
                rows, ["key"], "step", period_index("step", chunk), "value"
            )
        ),
        expected,
    )


def labeled_range(spark, label_expr):
    """Return at least 16 partitions of 1,000 rows, with a single `event_date_hour` column computed from `id`."""
    num_partitions = max(16, spark.sparkContext.defaultParallelism)
    return spark.range(1000 * num_partitions, numPartitions=num_partitions).selectExpr(
        f"string({label_expr}) AS event_date_hour"
    )
