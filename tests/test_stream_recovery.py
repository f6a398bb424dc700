"""Tests that every streaming job recovers from crashes with exact results on edge-case tables."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablekit.plans import order_streams, word_streams
from tablekit.sources.tables import read_table
from tablekit.storage import FileStore
from tablekit.streaming import (
    archive,
    arrival_windows,
    event_windows,
    moderation,
    orders,
    redeliveries,
    sessions,
    word_state,
)
from tablekit.streaming.replay import replay
from tests.odd_tables import EDGE_CASE_TABLES
from tests.stream_support import Deliveries, crash
from tests.support import to_multiset, run_sql

WORD_JOBS = {
    word_state.RunningWordCount: word_streams.RUNNING_WORD_COUNT_SQL,
    word_state.WindowedWordState: word_streams.WINDOWED_WORD_STATE_SQL,
    word_state.WordStateHistory: word_streams.WINDOW_STATE_HISTORY_SQL,
    arrival_windows.IntervalWordCounts: word_streams.INTERVAL_WORD_COUNTS_SQL,
    arrival_windows.WindowWordCounts: word_streams.WINDOW_WORD_COUNTS_SQL,
    arrival_windows.TopWords: word_streams.TOP_WORDS_SQL,
    event_windows.EventTimeWordCounts: word_streams.EVENT_TIME_WINDOWS_SQL,
    event_windows.ClosingWindowWordCounts: word_streams.CLOSING_WINDOWS_SQL,
    moderation.AllowedWordWindows: word_streams.ALLOWED_WORD_WINDOWS_SQL,
    moderation.MessageScreening: word_streams.DENIED_MESSAGES_SQL,
    moderation.SenderScores: word_streams.SENDER_SCORES_SQL,
    archive.TopicArchive: word_streams.TOPIC_ARCHIVE_SQL,
    sessions.UserSessions: word_streams.USER_SESSIONS_SQL,
}
ORDER_JOBS = {
    orders.PartitionTotals: order_streams.PARTITION_TOTALS_SQL,
    orders.OrderLedger: order_streams.ORDER_LEDGER_SQL,
    orders.OrderQuarantine: order_streams.ORDER_REJECTS_SQL,
    orders.OrderWindowTotals: order_streams.ORDER_WINDOW_TOTALS_SQL,
    orders.UserOrderTotals: order_streams.USER_ORDER_TOTALS_SQL,
    orders.OrderBalances: order_streams.ORDER_BALANCES_SQL,
}
LOOKUP_TABLES = {
    moderation.AllowedWordWindows: "deny_words",
    moderation.MessageScreening: "deny_words",
    moderation.SenderScores: "word_rules",
}


def build_job(job_type, spark, data_dir, folder):
    loaders = (
        [partial(read_table, spark, data_dir, LOOKUP_TABLES[job_type])]
        if job_type in LOOKUP_TABLES
        else []
    )
    return job_type(spark, str(folder / "job"), *loaders)


def assert_job_matches_sql(job, data_dir):
    columns, expected = run_sql(data_dir, (WORD_JOBS | ORDER_JOBS)[type(job)])
    assert to_multiset(job.result().select(*columns)) == to_multiset(expected)


@pytest.mark.parametrize("job_type", WORD_JOBS | ORDER_JOBS)
def test_recovers_from_crash_between_write_and_checkpoint(
    spark, odd_dir, tmp_path, job_type
):
    job = build_job(job_type, spark, odd_dir, tmp_path)
    original_write_batch = job.write_batch
    written_batch_ids = []

    def record_and_write(batch_df, batch_id):
        written_batch_ids.append(batch_id)
        original_write_batch(batch_df, batch_id)

    job.write_batch = record_and_write
    table = "word_messages" if job_type in WORD_JOBS else "order_messages"
    stored_order = F.monotonically_increasing_id()
    replay(
        read_table(spark, odd_dir, table), job, order=stored_order, crash_after_batch=1
    )
    assert written_batch_ids == [0, 1, 1, 2]
    assert_job_matches_sql(build_job(job_type, spark, odd_dir, tmp_path), odd_dir)


@pytest.mark.parametrize(
    "job_type",
    [
        archive.TopicArchive,
        moderation.MessageScreening,
        arrival_windows.WindowWordCounts,
        word_state.RunningWordCount,
    ],
)
def test_recovers_from_crash_before_each_rename(
    spark, odd_dir, tmp_path, monkeypatch, job_type
):
    job = build_job(job_type, spark, odd_dir, tmp_path)
    topic = Deliveries(tmp_path)
    topic.add(*EDGE_CASE_TABLES["word_messages"][:15])
    topic.run(job)
    topic.add(*EDGE_CASE_TABLES["word_messages"][15:])
    original_rename = FileStore.rename
    attempted_targets = set()

    def crash_on_first_attempt(store, source, target):
        if target not in attempted_targets:
            attempted_targets.add(target)
            crash()
        original_rename(store, source, target)

    monkeypatch.setattr(FileStore, "rename", crash_on_first_attempt)
    for attempt in range(20):
        try:
            topic.run(job)
            break
        except StreamingQueryException:
            assert len(attempted_targets) == attempt + 1
    assert attempted_targets
    assert_job_matches_sql(job, odd_dir)


@pytest.mark.parametrize("job_type", [orders.PartitionTotals, archive.TopicArchive])
def test_deduplicates_batches_above_single_task_limit(
    spark, odd_dir, tmp_path, monkeypatch, no_broadcast, job_type
):
    monkeypatch.setattr(redeliveries, "ONE_TASK_ROWS", 0)
    job = build_job(job_type, spark, odd_dir, tmp_path)
    table = "word_messages" if job_type in WORD_JOBS else "order_messages"
    stored_order = F.monotonically_increasing_id()
    replay(
        read_table(spark, odd_dir, table), job, order=stored_order, crash_after_batch=1
    )
    assert_job_matches_sql(job, odd_dir)
