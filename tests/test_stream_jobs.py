"""Tests for streaming jobs across batches: publishing, deny list reloads and row quarantine."""

import os
import threading
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tablekit.functions.times import SlidingWindows
from tablekit.plans.word_streams import DENIED_MESSAGES_SQL
from tablekit.sources.tables import SCHEMAS, read_table
from tablekit.sources.topics import FolderTopic
from tablekit.streaming import arrival_windows
from tablekit.streaming.archive import TopicArchive
from tablekit.streaming.arrival_windows import TopWords, WindowWordCounts
from tablekit.streaming.event_windows import ClosingWindowWordCounts
from tablekit.streaming.moderation import (
    AllowedWordWindows,
    MessageScreening,
    with_denied_words,
)
from tablekit.streaming.orders import OrderLedger, OrderQuarantine
from tablekit.streaming.sessions import UserSessions
from tablekit.streaming.word_state import RunningWordCount, WindowedWordState
from tests.stream_support import Deliveries, crash
from tests.support import (
    EPOCH,
    assert_matches_sql,
    at,
    to_multiset,
    make_df,
    listed,
    get_physical_plan,
)


@pytest.fixture
def topic(spark, tmp_path):
    return Deliveries(tmp_path)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def make_deny_list_loader(spark, words):
    """Return a loader that builds a deny list from the contents of ``words`` on each call."""
    return lambda: make_df(
        spark, [(0, word, EPOCH, None) for word in words], SCHEMAS["deny_words"]
    )


def test_publishes_counts_after_each_micro_batch(spark, topic, folder):
    job, totals = RunningWordCount(spark, folder), []
    for _ in range(3):
        topic.add_payloads("a a")
    job.start(
        FolderTopic(str(topic.folder), max_files_per_batch=1),
        until_caught_up=True,
        after_batch=lambda _: totals.extend(listed(job.result())),
    ).awaitTermination()
    assert totals == [("a", 2), ("a", 4), ("a", 6)]


def test_running_job_processes_new_records(spark, topic, folder):
    job = OrderLedger(spark, folder)
    batch_written = threading.Event()
    query = job.start(topic.topic, after_batch=lambda _: batch_written.set())
    try:
        topic.add_payloads("4", "-1")
        assert batch_written.wait(timeout=60)
    finally:
        query.stop()
    assert listed(job.result()) == [(at(0), 2, 3, 3)]


@pytest.mark.parametrize("job_type", [WindowedWordState, WindowWordCounts])
@pytest.mark.parametrize(("length", "slide"), [(10, 3), (9, 2)])
def test_windows_must_be_multiples_of_batch_interval(
    spark, folder, job_type, length, slide
):
    windows = SlidingWindows(timedelta(seconds=length), timedelta(seconds=slide))
    with pytest.raises(ValueError, match="multiples of the batch interval"):
        job_type(spark, folder, windows)


def test_resume_requires_same_job_type_and_windows(spark, topic, folder):
    topic.add_payloads("a")
    topic.run(WindowedWordState(spark, folder))
    shorter_windows = SlidingWindows(timedelta(seconds=6), timedelta(seconds=3))
    for other_job in (
        WindowedWordState(spark, folder, shorter_windows),
        RunningWordCount(spark, folder),
    ):
        with pytest.raises(ValueError, match="was started as WindowedWordState"):
            topic.run(other_job)
    topic.add_payloads("a")
    topic.run(job := WindowedWordState(spark, folder))
    assert listed(job.result()) == [("a", 6)]


@pytest.mark.parametrize(
    ("job_type", "other"),
    [
        (ClosingWindowWordCounts, {"grace": timedelta(seconds=1)}),
        (TopWords, {"limit": 3}),
        (UserSessions, {"gap": timedelta(seconds=1)}),
    ],
)
def test_resume_rejects_changed_job_config(spark, topic, folder, job_type, other):
    topic.run(job_type(spark, folder))
    with pytest.raises(ValueError, match="was started as"):
        topic.run(job_type(spark, folder, **other))


def test_file_with_old_modification_time_is_counted_once(spark, topic, folder):
    job = OrderLedger(spark, folder)
    for age_days in (0, 30, 0):
        existing_files = set(topic.folder.iterdir())
        topic.add_payloads("1")
        (file,) = set(topic.folder.iterdir()) - existing_files
        os.utime(file, (time.time() - age_days * 86_400,) * 2)
        topic.run(job)
    assert listed(job.result()) == [(at(0), 3, 3, 3)]


def test_action_receives_full_counts_for_updated_windows_only(spark, topic, folder):
    counts_by_batch = {}

    def capture_counts(counts_df, batch_id):
        counts_by_batch[batch_id] = to_multiset(counts_df.drop("window_end"))

    windows = SlidingWindows(timedelta(seconds=6), timedelta(seconds=3))
    job = WindowWordCounts(spark, folder, windows, capture_counts)
    for payload, second in [("a b", 3), ("far", 60), ("a", 0), (None, 9)]:
        topic.add_payloads(payload, second=second)
        topic.run(job)
    assert counts_by_batch[2] == to_multiset(
        [(at(-3), "a", 1), (at(0), "a", 2), (at(0), "b", 1)]
    )
    assert counts_by_batch[3] == to_multiset([])


@pytest.mark.parametrize(("arrivals", "step"), [(18, 60), (20_001, 12)])
def test_sparse_batch_publishes_only_affected_windows(
    spark, topic, folder, arrivals, step
):
    counts_by_batch = {}

    def capture_counts(counts_df, batch_id):
        counts_by_batch[batch_id] = to_multiset(counts_df.drop("window_end"))

    job = WindowWordCounts(spark, folder, action=capture_counts)
    seconds = range(0, arrivals * step, step)
    for word, delay in (("old", 3), ("new", 0)):
        topic.add(
            *((0, second, 1, word, None, at(second + delay)) for second in seconds)
        )
        topic.run(job)
    window_offsets = [("new", -6), ("new", -3), ("new", 0), ("old", -3), ("old", 0)]
    expected = (
        (at(second + offset), word, 1)
        for second in seconds
        for word, offset in window_offsets
    )
    assert counts_by_batch[1] == to_multiset(expected)


@pytest.mark.parametrize(
    ("limit", "value"),
    [("_MAX_LISTED_STARTS", 1), ("_MAX_SKIPPED_GAPS", 0), ("_MAX_SKIPPED_GAPS", 1)],
)
def test_batch_updates_non_contiguous_windows(
    spark, topic, folder, monkeypatch, limit, value
):
    monkeypatch.setattr(arrival_windows, limit, value)
    job = WindowWordCounts(spark, folder)
    for second in (30, 0):
        topic.add_payloads("a", second=second)
        topic.add_payloads("a", second=60)
        topic.run(job)
    counts = {-6: 1, -3: 1, 0: 1, 24: 1, 27: 1, 30: 1, 54: 2, 57: 2, 60: 2}
    assert to_multiset(job.result()) == to_multiset(
        (at(s), at(s + 9), "a", n) for s, n in counts.items()
    )


def test_deny_list_change_reevaluates_entire_windows(spark, topic, folder):
    denied_words = []
    job = AllowedWordWindows(spark, folder, make_deny_list_loader(spark, denied_words))
    for words, expected in [([], {("a", 1)}), (["a"], set()), (["b"], {("a", 3)})]:
        denied_words[:] = words
        topic.add_payloads("a")
        topic.run(job)
        assert set(listed(job.result().select("word", "n"))) == expected


def test_deny_list_entry_added_after_last_row_of_window_still_applies(
    spark, topic, folder
):
    entries, starts_by_batch = [], {}

    def capture_window_starts(counts_df, batch_id):
        starts_by_batch[batch_id] = {
            start for (start,) in listed(counts_df.select("window_start"))
        }

    def get_spam_windows():
        return to_multiset(job.result().filter("word = 'spam'").select("window_start"))

    job = AllowedWordWindows(
        spark,
        folder,
        lambda: make_df(spark, entries, SCHEMAS["deny_words"]),
        action=capture_window_starts,
    )
    topic.add_payloads("spam ham")
    topic.run(job)
    for removed_at, expected_starts in [(None, [-6]), (at(7), [-6, 0])]:
        entries[:] = [(1, "spam", at(5), removed_at)]
        topic.add_payloads(None, second=100)
        topic.run(job)
        assert get_spam_windows() == to_multiset(
            (at(start),) for start in expected_starts
        )
    assert (starts_by_batch[1], starts_by_batch[2]) == ({at(-3), at(0)}, {at(0)})


def test_reloads_deny_list_without_restart(spark, topic, folder):
    denied_words = []
    job = MessageScreening(spark, folder, make_deny_list_loader(spark, denied_words))
    topic.add_payloads("spam")
    topic.add_payloads("spam")
    job.start(
        FolderTopic(str(topic.folder), max_files_per_batch=1),
        until_caught_up=True,
        after_batch=lambda _: denied_words.append("spam"),
    ).awaitTermination()
    assert (job.clean_records().count(), job.result().count()) == (1, 1)


def test_routes_each_record_to_one_output_when_deny_list_changes_after_crash(
    spark, topic, folder
):
    denied_words = ["spam"]
    job = MessageScreening(spark, folder, make_deny_list_loader(spark, denied_words))
    topic.add_payloads("spam", "ham", None)
    with pytest.raises(StreamingQueryException):
        topic.run(job, after_batch=crash)
    denied_words[:] = ["ham"]
    topic.run(job)
    assert listed(job.result().select("payload")) == [("spam",)]
    assert to_multiset(job.clean_records().select("payload")) == to_multiset(
        [("ham",), (None,)]
    )


@pytest.mark.parametrize("max_inline_words", [1, 1000])
def test_denied_words_are_independent_of_inline_threshold(
    spark, odd_dir, max_inline_words
):
    records_df = read_table(spark, odd_dir, "word_messages").distinct()
    screened_df = with_denied_words(
        records_df, read_table(spark, odd_dir, "deny_words"), max_inline_words
    )
    assert screened_df.count() == records_df.count()
    denied_df = screened_df.filter("n_hits > 0").drop("payload", "ts", "arrived_at")
    assert_matches_sql(denied_df, odd_dir, DENIED_MESSAGES_SQL)


def test_quarantines_late_rows_and_rows_without_event_time(spark, topic, folder):
    job = ClosingWindowWordCounts(spark, folder, grace=timedelta(seconds=5))
    topic.add(
        (0, 1, 1, "punctual", at(0), at(124.999999)),
        (0, 2, 1, "partly", at(0), at(125)),
        (0, 3, 1, "wholly", at(0), at(605)),
        (0, 4, 1, "timeless", None, at(0)),
    )
    topic.run(job)
    assert to_multiset(job.result().select("word")) == {
        ("punctual",): 3,
        ("partly",): 2,
    }
    reasons = dict(listed(job.set_aside().select("payload", "reason")))
    assert reasons == {"partly": "late", "wholly": "late", "timeless": "no_event_time"}


def test_archive_partitions_json_files_by_hour(spark, topic, tmp_path, folder):
    job = TopicArchive(spark, folder)
    for second in (-1, 0, 3599):
        topic.add_payloads("a", second=second)
        topic.run(job)
    hours = sorted(
        file.parent.name for file in (tmp_path / "job/archive").glob("*/*.json")
    )
    assert hours == ["hour=2025-05-14T23", "hour=2025-05-15T00", "hour=2025-05-15T00"]
    assert len(list((tmp_path / "job/outbox").iterdir())) == 1


def test_handles_batches_containing_only_duplicates(spark, topic, folder, no_broadcast):
    job = OrderQuarantine(spark, folder)
    valid = (0, 1, 1, "5", None, at(0))
    invalid = (0, 2, 1, "x", None, at(0))
    for record in (valid, invalid, valid, invalid):
        topic.add(record)
        topic.run(job)
    assert listed(job.result()) == [(0, 2, "x", "not_integer")]


def test_windowed_state_does_not_expand_rows_per_window(spark, odd_dir, folder):
    uneven_windows = SlidingWindows(timedelta(seconds=9), timedelta(seconds=6))
    job = WindowedWordState(spark, folder, uneven_windows)
    plan = get_physical_plan(job.prepare(read_table(spark, odd_dir, "word_messages")))
    assert "Expand" not in plan and plan.count("Generate") == 1
    records = [(0, 0, 1, "twice", None, at(1)), (0, 1, 1, "once", None, at(4))]
    totals_df = job.prepare(make_df(spark, records, SCHEMAS["word_messages"]))
    assert dict(listed(totals_df)) == {"twice": 2, "once": 1}
