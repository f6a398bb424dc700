"""Tests for join correctness under skew, hot-key salting and broadcast thresholds."""

import pytest
from pyspark.sql import functions as F

from tablekit.operators.joins import (
    BROADCAST_BYTES_SETTING,
    KeySplits,
    find_hot_keys,
    fits_broadcast,
    many_to_many_join,
    lookup_join,
    cross_join,
    salted_join,
)
from tablekit.session import default_settings
from tests.support import (
    to_multiset,
    make_df,
    largest_partition_share,
    listed,
    get_physical_plan,
)


def make_skewed_df(spark, n_rows, value_col, hot_key=0):
    """Build a DataFrame where half of the rows have ``hot_key`` and the rest have unique keys."""
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key).cast("bigint")).otherwise(
        F.col("id")
    )
    return spark.range(n_rows).select(key.alias("k"), F.col("id").alias(value_col))


def test_only_hot_keys_are_salted(spark):
    assert not find_hot_keys(spark.range(50_000).toDF("k"), ["k"]).any_hot
    salt_counts = find_hot_keys(make_skewed_df(spark, 50_000, "v"), ["k"]).pieces
    assert sum(count > 1 for count in salt_counts) == 1


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how, null_safe):
    left_df = make_skewed_df(spark, 4000, "v").union(
        make_skewed_df(spark, 4000, "v", hot_key=None)
    )
    right_df = make_df(
        spark, [(0, "a"), (0, "b"), (None, "c"), (7, "d"), (8, "e")], "k long, w string"
    )
    renamed_df = right_df.withColumnRenamed("k", "other")
    join_condition = (
        F.col("k").eqNullSafe(F.col("other"))
        if null_safe
        else F.col("k") == F.col("other")
    )
    joined_df = salted_join(left_df, right_df, ["k"], how, null_safe=null_safe)
    assert "_piece" in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(
        left_df.join(renamed_df, join_condition, how).drop("other")
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, no_broadcast):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = salted_join(
            make_skewed_df(spark, 60_000, "v"), spark.range(60_000).toDF("k"), ["k"]
        )
        assert largest_partition_share(joined_df) < 0.3


def test_salted_join_rejects_mismatched_key_types(spark):
    int_key_df = make_df(spark, [(0,)], "k int")
    with pytest.raises(TypeError):
        salted_join(
            make_skewed_df(spark, 10, "v"), int_key_df, ["k"], splits=KeySplits((2, 1))
        )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        salted_join(
            make_skewed_df(spark, 10, "v"),
            make_skewed_df(spark, 10, "w"),
            ["k"],
            "full",
        )


def test_many_to_many_join_drops_unmatched_keys(spark):
    left_df = make_df(spark, [(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    right_df = make_df(spark, [(key, 99) for key in (1, 2, 3, 4)], "k int, w int")
    assert to_multiset(many_to_many_join(left_df, right_df, ["k"])) == to_multiset(
        [(1, "a", 99), (2, "b", 99), (3, "c", 99)]
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_on_both_sides_produces_each_pair_once(spark, hot_key):
    joined_df = many_to_many_join(
        make_skewed_df(spark, 4400, "v", hot_key),
        make_skewed_df(spark, 4400, "w", hot_key),
        ["k"],
    )
    n_rows, n_distinct = joined_df.agg(F.count("*"), F.count_distinct("v", "w")).first()
    assert n_rows == n_distinct == 2200 * 2200 + 2200
    assert largest_partition_share(joined_df) < 0.5
    assert get_physical_plan(joined_df).count("Exchange") == 2


def test_key_skewed_only_in_join_output_is_distributed(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    key = F.when(F.col("id") % 250 == 0, F.lit(0)).otherwise(F.col("id")).alias("k")
    left_df, right_df = (
        session.range(200_000).select(key, F.col("id").alias(name)) for name in "vw"
    )
    assert not find_hot_keys(left_df, ["k"]).any_hot
    joined_df = many_to_many_join(left_df, right_df, ["k"])
    n_rows, n_distinct = joined_df.agg(F.count("*"), F.count_distinct("v", "w")).first()
    assert n_rows == n_distinct == 800 * 800 + 199_200
    assert largest_partition_share(joined_df) < 0.1


def test_hot_keys_from_preaggregated_counts_match_raw_rows(spark):
    df = make_skewed_df(spark, 50_000, "v")
    assert find_hot_keys(df.groupBy("k").count(), ["k"], "count") == find_hot_keys(
        df, ["k"]
    )


def test_fits_broadcast_uses_measured_size_in_bytes(spark):
    df = make_df(
        spark, [("x" * 5000, [1, 2], None)], "k string, list array<int>, w string"
    )
    with default_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert not fits_broadcast(df)
        assert fits_broadcast(df.drop("k"))


def test_lookup_join_falls_back_to_shuffle_above_broadcast_threshold(spark, request):
    df = make_skewed_df(spark, 4000, "v")
    lookup_df = make_df(spark, [(0, 1), (3, 2)], "k long, w int")
    broadcast_join_df = lookup_join(df, lookup_df, ["k"])
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    request.getfixturevalue("no_broadcast")
    shuffle_join_df = lookup_join(df, lookup_df, ["k"])
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert to_multiset(shuffle_join_df) == to_multiset(broadcast_join_df)


def test_table_measured_above_threshold_is_not_auto_broadcast(spark):
    df = make_skewed_df(spark, 4000, "v")
    lookup_df = make_df(spark, [(0, 1)], "k long, w int")
    with default_settings(spark, {BROADCAST_BYTES_SETTING: "1"}):
        for joined_df in (
            lookup_join(df, lookup_df, ["k"]),
            many_to_many_join(df, lookup_df, ["k"]),
        ):
            joined_df.collect()
            assert "Broadcast" not in get_physical_plan(joined_df)


def test_cross_join_returns_all_pairs_with_and_without_broadcast(spark, request):
    left_df = make_df(spark, [(1,), (1,), (None,), *zip(range(2, 30))], "v int")
    right_df = make_df(
        spark, [("a", 1), ("a", 1), (None, None)], "word string, weight int"
    )
    expected = to_multiset(
        left + right for left in listed(left_df) for right in listed(right_df)
    )
    assert to_multiset(cross_join(left_df, right_df)) == expected
    request.getfixturevalue("no_broadcast")
    block_join_df = cross_join(left_df, right_df)
    assert to_multiset(block_join_df) == expected
    assert "Cartesian" not in get_physical_plan(
        block_join_df
    ) and "NestedLoop" not in get_physical_plan(block_join_df)
