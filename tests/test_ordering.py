"""Tests for global row numbering, running totals, rankings and slice assignment."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tablekit.operators.ordering import (
    collect_first_n,
    top_n_rows,
    with_row_number,
    with_running_total,
    with_slice_number,
)
from tablekit.plans.tags import tags_sorted_by_user
from tablekit.session import default_settings
from tests.support import (
    make_df,
    largest_partition_share,
    listed,
    get_physical_plan,
    run_sql,
)


@pytest.fixture(autouse=True)
def several_ranges(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_rows_are_numbered_and_returned_in_sort_order(spark):
    values = random.Random(1).choices(range(300), k=2000)
    numbered_df = with_row_number(make_df(spark, zip(values), "v int"), [F.desc("v")])
    assert listed(numbered_df) == list(enumerate(sorted(values, reverse=True), start=1))
    assert listed(numbered_df.filter("v = 7")) == [
        row for row in listed(numbered_df) if row[1] == 7
    ]
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_duplicate_rows_span_multiple_range_partitions(spark):
    numbered_df = with_row_number(
        spark.range(0, 8000, 1, 8).select(F.lit("same").alias("v")), ["v"]
    )
    assert [row[0] for row in listed(numbered_df)] == list(range(1, 8001))
    assert largest_partition_share(numbered_df) < 0.4


@pytest.mark.parametrize(
    ("ascending", "order"), [(True, "NULLS FIRST"), (False, "DESC NULLS LAST")]
)
def test_tags_sort_ascending_and_descending(spark, odd_dir, ascending, order):
    _, expected = run_sql(
        odd_dir, f"FROM user_tags ORDER BY user_id {order}, tag NULLS FIRST"
    )
    assert [
        row[1:] for row in listed(tags_sorted_by_user(spark, odd_dir, ascending))
    ] == expected


def test_running_totals_accumulate_across_range_partitions(spark):
    values = random.Random(2).choices([None, -5, 3, 2**40], k=500)
    df = make_df(spark, enumerate(values), "t int, v long").repartition(5)
    totals = sorted(listed(with_running_total(df, ["t"], "v", "total")))
    assert [row[2] for row in totals] == list(
        accumulate(value or 0 for value in values)
    )


def test_top_n_rows_breaks_ties_and_sorts_nulls_last(spark):
    df = make_df(
        spark,
        [("b", 2), ("a", 2), ("c", 9), ("d", None), ("e", -1)],
        "w string, n long",
    )
    assert listed(top_n_rows(df, 2, "n", "w")) == [(1, "c", 9), (2, "a", 2)]
    assert [row[1] for row in listed(top_n_rows(df, 10, "n", "w"))] == list("cabed")


def test_collect_first_n_respects_sort_order(spark):
    df = make_df(spark, [(3, 1), (1, 3), (2, 2)], "id int, v int")
    result_df = spark.range(1).select(
        *(collect_first_n(df, 2, "v", sort_col) for sort_col in ("id", "v"))
    )
    assert listed(result_df) == [((3, 2), (1, 2))]


@pytest.mark.parametrize(
    ("size", "slices", "spread"),
    [
        (20, 4, 10),
        (10, 4, 10**6),
        (10, 3, 2**61),
        (2, 5, 10),
        (7, 1, 9),
        (900, 7, 2**30),
        (300, 70, 999),
    ],
)
def test_slice_numbers_match_brute_force(spark, size, slices, spread):
    keys = random.Random(size).sample(range(-spread, spread), size)
    sorted_keys = sorted(keys)
    expected = {
        key: index
        for index in range(slices)
        for key in sorted_keys[index * size // slices : (index + 1) * size // slices]
    }
    sliced_df = with_slice_number(make_df(spark, zip(keys), "k long"), "k", slices)
    assert dict(listed(sliced_df)) == expected


def test_small_slice_count_avoids_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        with_slice_number(spark.range(1000), "id", 4)
    )
