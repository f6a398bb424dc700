"""Tests for custom Python aggregators."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tablekit.functions.aggregates import mean_or_nan
from tablekit.functions.aggregators import day_streaks, trimmed_mean
from tablekit.operators.custom_aggregate import (
    Aggregator,
    aggregate_all,
    aggregate_by_key,
)
from tests.support import to_multiset, make_df, listed


def exact_mean():
    def add(buffer, values):
        non_null_values = [value for value in values if value is not None]
        return buffer[0] + sum(non_null_values), buffer[1] + len(non_null_values)

    return Aggregator(
        zero=lambda: (0, 0),
        add=add,
        merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
        finish=lambda buffer: buffer[0] / buffer[1] if buffer[1] else math.nan,
        result_type="double",
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_edge_case_results_are_independent_of_partitioning(spark, partitions):
    pairs = [
        (1, 10),
        (1, 20),
        (1, None),
        (None, 3),
        (2**62 + 1, None),
        (2**62, 4),
        (2**62, 4),
    ]
    df = make_df(spark, pairs, "k long, v int").repartition(partitions)
    means_df = aggregate_by_key(df, "k", "v", exact_mean(), "mean")
    assert means_df.dtypes == [("k", "bigint"), ("mean", "double")]
    assert to_multiset(means_df) == to_multiset(
        [(1, 15.0), (None, 3.0), (2**62 + 1, math.nan), (2**62, 4.0)]
    )
    assert listed(aggregate_by_key(df.limit(0), "k", "v", exact_mean(), "mean")) == []


def test_task_handles_more_keys_than_max_open_buffers(spark):
    df = spark.range(0, 90_000, 1, 2).selectExpr("string(id % 25000) AS k", "id")
    means_df = aggregate_by_key(
        df, "k", "id", exact_mean(), "mean", max_open_buffers=15_000
    )
    assert to_multiset(means_df) == to_multiset(df.groupBy("k").agg(mean_or_nan("id")))


def test_hot_key_shuffles_one_buffer_per_task(spark):
    buffer_counter = Aggregator(
        lambda: 1, lambda acc, _: acc, lambda a, b: a + b, int, "int"
    )
    df = spark.range(0, 120_000, 1, 3).withColumn("k", F.lit("hot"))
    assert listed(aggregate_by_key(df, "k", "id", buffer_counter, "buffers")) == [
        ("hot", 3)
    ]


@pytest.mark.parametrize(("size", "partitions"), [(0, 1), (101, 1), (101, 7)])
def test_global_aggregate_returns_exactly_one_row(spark, size, partitions):
    mean_df = aggregate_all(
        spark.range(0, size, 1, partitions), "id", exact_mean(), "mean"
    )
    assert listed(mean_df) == [(50.0 if size else "NaN",)]


def test_trimmed_mean_splits_ties_at_cutoff(spark):
    df = make_df(
        spark, zip([1, 1, 1, 5, None, 9, 9, 2, 2, 2, 90]), "age int"
    ).repartition(3)
    summary_df = aggregate_all(df, F.struct("*"), trimmed_mean("age", 20), "summary")
    assert listed(summary_df) == [((11, 6, 1, 9, 3.5),)]


def test_longest_streak_breaks_ties_by_earliest_start(spark):
    daily_values = [(9, 1), (1, 4), (8, 1), (2, 0), (1, -9), (3, None), (5, 2)]
    df = make_df(
        spark,
        [(1, date(2025, 5, d), v) for d, v in daily_values],
        "k int, day date, v int",
    )
    streaks_df = aggregate_by_key(
        df.repartition(3), "k", F.struct("*"), day_streaks("day", "v"), "s"
    )
    assert listed(streaks_df) == [(1, (5, 3, 2, date(2025, 5, 1), -5))]
