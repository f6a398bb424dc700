"""Tests for keyed aggregates, batch functions, sketches and rule-based text scoring."""

from collections import Counter
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tablekit.operators import keyed
from tablekit.operators.batches import for_each_batch, map_batches
from tablekit.operators.sketches import frequent_values, split_points
from tablekit.operators.words import score_texts
from tablekit.plans.files import FILE_RULE_GRID_SQL, file_rule_grid
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_df,
    listed,
    get_physical_plan,
)


def make_int_df(spark, *values):
    return make_df(spark, zip(values), "v int")


@pytest.mark.parametrize("partitions", [1, 7])
def test_keyed_aggregates_are_independent_of_partitioning(spark, partitions):
    pairs = [("a", 1), ("b", 1), ("b", 1), ("b", None), (None, None)]
    df = make_df(spark, pairs, "k string, v int").repartition(partitions)
    totals_df = keyed.sum_by_key(df, "k", "v", start=10)
    assert to_multiset(totals_df) == to_multiset([("a", 11), ("b", 12), (None, 10)])
    means_df = keyed.mean_by_key(df, "k", "v")
    assert to_multiset(means_df) == to_multiset(
        [("a", 1, 1, 1.0), ("b", 2, 2, 1.0), (None, 0, 0, None)]
    )
    lists_df = keyed.list_by_key(df, "k", "v", "values")
    assert to_multiset(lists_df) == to_multiset(
        [("a", 1, [1]), ("b", 3, [None, 1, 1]), (None, 1, [None])]
    )
    pages_df = keyed.list_pages_by_key(df, "k", "v", "values", page_size=2)
    assert to_multiset(pages_df) == to_multiset(
        [("a", 1, [1]), ("b", 1, [None, 1]), ("b", 2, [1]), (None, 1, [None])]
    )


def test_cogroup_accepts_any_number_of_dataframes(spark):
    cogrouped_df = keyed.cogroup_lists(
        "k",
        texts=make_df(spark, [(1, "a"), (2, "b")], "k int, v string"),
        numbers=make_df(spark, [(1, 99), (4, 99)], "k int, v int"),
        flags=make_df(spark, [(4, True)], "k int, v boolean"),
    )
    assert to_multiset(cogrouped_df) == to_multiset(
        [(1, ["a"], [99], []), (2, ["b"], [], []), (4, [], [99], [True])]
    )


def test_setup_and_teardown_run_once_per_partition(spark):
    n_setups = spark.sparkContext.accumulator(0)
    n_teardowns = spark.sparkContext.accumulator(0)

    @contextmanager
    def partition_context(config):
        n_setups.add(1)
        yield config["label"]
        n_teardowns.add(1)

    def summarize_batch(batch, label):
        return pa.record_batch({"label": [label], "n": [len(batch)]})

    df = spark.range(0, 60_000, 1, 2)
    summaries = listed(
        map_batches(
            df,
            summarize_batch,
            "label string, n long",
            {"label": "x"},
            partition_context,
        )
    )
    assert len(summaries) > 2 and sum(n for _, n in summaries) == 60_000
    assert {label for label, _ in summaries} == {"x"}
    assert (n_setups.value, n_teardowns.value) == (2, 2)


def test_for_each_batch_processes_all_rows_and_propagates_errors(spark):
    total = spark.sparkContext.accumulator(0)
    for_each_batch(
        spark.range(30_000),
        lambda batch, factor: total.add(len(batch) * factor),
        setting=2,
    )
    assert total.value == 60_000
    with pytest.raises(Exception, match="ZeroDivisionError"):
        for_each_batch(
            spark.range(1), lambda batch, divisor: len(batch) / divisor, setting=0
        )


def test_frequent_values_stay_within_error_bounds_on_sketch_overflow(spark):
    value_expr = F.expr("if(id % 2 = 0, int(sqrt(id % 1000)), -id)")
    df = spark.range(0, 400_000, 1, 6).select(value_expr.alias("v"))
    exact_counts = Counter(dict(listed(df.filter("v >= 0").groupBy("v").count())))
    estimates = {
        value: n for value, n, _ in listed(frequent_values(df, "v", one_in=100))
    }
    assert {value for value, n in exact_counts.items() if n >= 4000} <= set(estimates)
    assert all(
        exact_counts[v] >= 2000 and abs(n - exact_counts[v]) <= 2000
        for v, n in estimates.items()
    )


def test_split_points_preserve_keys_beyond_double_precision(spark):
    df = spark.range(0, 300_000, 1, 6).select((F.col("id") * 2 + 2**60 + 1).alias("k"))
    points = listed(split_points(df, "k", 10))
    assert [row[0] for row in points] == list(range(1, 10))
    for split_no, key, total in points:
        assert key % 2 == 1 and total == 300_000
        assert abs((key - 2**60) // 2 - split_no * 30_000) <= total / 200


@pytest.mark.parametrize("max_inline_rules", [1, 1000])
def test_text_scores_match_for_inlined_and_joined_rules(spark, max_inline_rules):
    rules_df = make_df(
        spark, [("hero", 1), ("king", 2), ("page", 0)], "word string, weight int"
    )
    texts = [(1, "hero king king x page"), (2, None), (2, None), (3, "  "), (4, "")]
    scored_df = score_texts(
        make_df(spark, texts, "id int, t string"), "t", rules_df, max_inline_rules
    )
    metric_dtypes = [(name, "bigint") for name in ("n_words", "n_matched", "score")]
    assert scored_df.dtypes == [("id", "int"), *metric_dtypes]
    expected = [(1, 5, 4, 5), (2, 0, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0), (4, 1, 0, 0)]
    assert to_multiset(scored_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("listed_words", "joins"),
    [([], False), (['"\\\x00'], False), (["w" * 5000], True)],
    ids=["empty", "escapes", "long"],
)
def test_rules_are_inlined_only_below_byte_limit(spark, listed_words, joins):
    rules_df = make_df(
        spark, [(word, 3) for word in listed_words], "word string, weight int"
    )
    scored_df = score_texts(
        make_df(spark, [(" ".join(["x", *listed_words]),)], "t string"), "t", rules_df
    )
    assert ("Join" in get_physical_plan(scored_df)) == joins
    n_rules = len(listed_words)
    assert listed(scored_df) == [(1 + n_rules, n_rules, 3 * n_rules)]


@pytest.mark.parametrize("max_inline_rules", [1, 1000])
def test_duplicate_rule_words_all_match_whether_inlined_or_joined(
    spark, max_inline_rules
):
    rules_df = make_df(
        spark, [("a", 2), ("a", 3), (None, 7), ("b", None)], "word string, weight int"
    )
    scored_df = score_texts(
        make_df(spark, [("a b c",)], "t string"), "t", rules_df, max_inline_rules
    )
    assert listed(scored_df) == [(3, 3, 5)]


def test_rule_grid_explodes_after_final_shuffle(spark, odd_dir, request):
    plan = get_physical_plan(file_rule_grid(spark, odd_dir))
    assert plan.index("Generate inline") < plan.index("Exchange")
    request.getfixturevalue("no_broadcast")
    assert_matches_sql(file_rule_grid(spark, odd_dir), odd_dir, FILE_RULE_GRID_SQL)
