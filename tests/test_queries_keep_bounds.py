"""Check queries with no SQL equivalent against brute-force results or their documented bounds."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from tablekit.plans import files, logins, messages, scores, word_streams
from tablekit.plans.sql_parts import EVENT_WINDOW_WORDS, address
from tests.support import to_multiset, reference_components, listed, run_sql


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_frequent_word_estimates_are_complete_and_within_error_bounds(spark, folder):
    exact_counts = dict(run_sql(folder, files.FOLDER_WORD_COUNT_SQL)[1])
    exact_counts.pop("", None)
    total = sum(exact_counts.values())
    estimates = listed(files.frequent_words_estimate(spark, folder))
    assert {word for word, n in exact_counts.items() if n >= total / 1000} <= {
        row[0] for row in estimates
    }
    for word, estimate, reported_total in estimates:
        assert exact_counts[word] >= total / 2000
        assert abs(estimate - exact_counts[word]) <= total / 2000
        assert reported_total == total


def test_rebalancing_preserves_rows_and_balances_shards(spark, folder):
    rows = listed(messages.orders_rebalanced(spark, folder))
    _, expected = run_sql(
        folder, "SELECT topic_partition, msg_offset, payload FROM order_messages"
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    shard_sizes = Counter(row[3] for row in rows)
    assert all(abs(shard_sizes[shard] - len(rows) / 3) <= 1 for shard in range(3))


def test_bucketing_keeps_each_user_in_one_bucket(spark, folder):
    rows = listed(scores.scores_bucketed_by_user(spark, folder))
    _, expected = run_sql(
        folder, "SELECT user_id, count(*) FROM user_scores GROUP BY user_id"
    )
    assert to_multiset((user_id, n) for user_id, _, n in rows) == to_multiset(expected)
    bucket_sizes = Counter(bucket for _, bucket, _ in rows)
    assert set(bucket_sizes) <= {0, 1}
    assert len(rows) < 100 or max(bucket_sizes.values()) <= 0.7 * len(rows)


@pytest.mark.parametrize("pieces", [None, 20])
def test_layout_report_covers_all_partitions_and_rows(spark, folder, pieces):
    report_df = scores.partition_layout_report(spark, folder, pieces)
    rows = report_df.collect()
    assert sorted(row.piece_no for row in rows) == list(range(len(rows)))
    assert all(row.n_pieces == len(rows) for row in rows)
    totals_df = report_df.selectExpr(
        "coalesce(sum(n_rows), 0)", "min(min_score)", "max(max_score)"
    )
    _, expected = run_sql(
        folder, "SELECT count(*), min(score), max(score) FROM user_scores"
    )
    assert listed(totals_df) == expected


def test_linked_accounts_match_reference_connected_components(spark, folder):
    logins_sql = (
        f"SELECT user_id, {address('ip')} FROM logins WHERE user_id IS NOT NULL"
    )
    _, login_rows = run_sql(folder, logins_sql)
    edges = [
        (user_id, user_id if ip_number is None else f"ip {ip_number}")
        for user_id, ip_number in login_rows
    ]
    user_groups = [
        sorted(node for node in component if isinstance(node, int))
        for component in reference_components(edges)
    ]
    expected = [
        (user_id, group[0], len(group)) for group in user_groups for user_id in group
    ]
    assert to_multiset(logins.linked_accounts(spark, folder)) == to_multiset(expected)


def test_distinct_word_estimates_are_within_tolerance(spark, folder):
    _, exact_rows = run_sql(
        folder,
        f"""SELECT window_start, window_end, count(*), count(DISTINCT word)
            FROM {EVENT_WINDOW_WORDS} WHERE word <> '' GROUP BY ALL ORDER BY ALL""",
    )
    estimated_rows = sorted(
        listed(word_streams.stream_distinct_words_estimate(spark, folder))
    )
    assert [row[:3] for row in estimated_rows] == [
        row[:3] for row in listed(exact_rows)
    ]
    for (*_, estimate), (*_, n_distinct) in zip(estimated_rows, exact_rows):
        assert abs(estimate - n_distinct) <= max(0.05 * n_distinct, 3)


def test_each_word_is_counted_in_three_processing_time_windows(spark, folder):
    started_at = datetime.now(UTC)
    totals = defaultdict(int)
    for start, end, word, n in listed(
        word_streams.stream_live_clock_windows(spark, folder)
    ):
        assert end - start == timedelta(seconds=9) and start.timestamp() % 3 == 0
        assert started_at < end and start <= datetime.now(UTC)
        totals[word] += n
    _, word_counts = run_sql(folder, word_streams.RUNNING_WORD_COUNT_SQL)
    assert totals == {word: 3 * n for word, n in word_counts}
