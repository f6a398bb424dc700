"""Queries that replay the stored word topic through a streaming job, with stops and restarts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablekit.functions.times import SlidingWindows
from tablekit.plans.sql_parts import (
    ARRIVAL_WINDOW_WORDS,
    EVENT_WINDOW_WORDS,
    MESSAGE_WORDS,
    SCORED_RECORDS,
    in_windows,
    interval_start,
    utc,
)
from tablekit.sources.tables import read_table
from tablekit.sources.topics import RECORD_ID
from tablekit.storage import new_work_folder
from tablekit.streaming.archive import TopicArchive
from tablekit.streaming.arrival_windows import (
    IntervalWordCounts,
    OutputAction,
    TopWords,
    WindowWordCounts,
)
from tablekit.streaming.event_windows import (
    ClosingWindowWordCounts,
    DistinctWordEstimates,
    EventTimeWordCounts,
)
from tablekit.streaming.job import ARRIVAL_WINDOWS, StreamJob
from tablekit.streaming.moderation import (
    AllowedWordWindows,
    MessageScreening,
    SenderScores,
)
from tablekit.streaming.replay import replay
from tablekit.streaming.sessions import SESSION_GAP, UserSessions
from tablekit.streaming.word_state import (
    LiveClockWordCounts,
    RunningWordCount,
    WindowedWordState,
    WordStateHistory,
    WordSurges,
)


def stream_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count per word."""
    return _replay_words(
        data_dir, RunningWordCount(spark, new_work_folder(spark, "word-count"))
    )


RUNNING_WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS n FROM {MESSAGE_WORDS} GROUP BY word"
)


def stream_windowed_word_state(
    spark: SparkSession, data_dir: str, windows: SlidingWindows = ARRIVAL_WINDOWS
) -> DataFrame:
    """Accumulate sliding-window counts into a running total per word."""
    job = WindowedWordState(spark, new_work_folder(spark, "word-state"), windows)
    return _replay_words(data_dir, job)


WINDOWED_WORD_STATE_SQL = f"""
SELECT word, count(*) AS total FROM {ARRIVAL_WINDOW_WORDS} GROUP BY word
"""


def stream_window_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each word's increment and running total per sliding window."""
    return _replay_words(
        data_dir, WordStateHistory(spark, new_work_folder(spark, "word-history"))
    )


WINDOW_STATE_HISTORY_SQL = f"""
SELECT window_end, word, count(*) AS added,
       sum(count(*)) OVER (PARTITION BY word ORDER BY window_end)::BIGINT AS total
FROM {ARRIVAL_WINDOW_WORDS}
GROUP BY window_end, word
"""


def stream_batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 3-second tumbling windows."""
    return _replay_words(
        data_dir, IntervalWordCounts(spark, new_work_folder(spark, "interval-words"))
    )


INTERVAL_WORD_COUNTS_SQL = f"""
SELECT make_timestamp({interval_start("arrived_at", 3_000_000)}) AS batch_start, word, count(*) AS n
FROM {MESSAGE_WORDS}
GROUP BY batch_start, word
"""


def stream_window_word_counts(
    spark: SparkSession,
    data_dir: str,
    windows: SlidingWindows = ARRIVAL_WINDOWS,
    action: OutputAction | None = None,
) -> DataFrame:
    """Count words in sliding windows, by default 9 seconds long with a 3-second slide.

    If given, ``action`` is called with the rows of each micro-batch.
    """
    job = WindowWordCounts(
        spark, new_work_folder(spark, "window-words"), windows, action
    )
    return _replay_words(data_dir, job)


WINDOW_WORD_COUNTS_SQL = f"""
SELECT window_start, window_end, word, count(*) AS n FROM {ARRIVAL_WINDOW_WORDS} GROUP BY ALL
"""


def stream_top_words(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most frequent words in 9-second windows that slide by 3 seconds."""
    return _replay_words(
        data_dir, TopWords(spark, new_work_folder(spark, "top-words"), limit=limit)
    )


TOP_WORDS_SQL = f"""
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word)::INTEGER AS row_no,
       word, n
FROM ({WINDOW_WORD_COUNTS_SQL})
WHERE word <> ''
QUALIFY row_no <= 10
"""


def stream_denylist_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in sliding windows, excluding those on a deny list reloaded every micro-batch."""
    load_deny_list = partial(read_table, spark, data_dir, "deny_words")
    job = AllowedWordWindows(
        spark, new_work_folder(spark, "allowed-words"), load_deny_list
    )
    return _replay_words(data_dir, job)


ALLOWED_WORD_WINDOWS_SQL = f"""
SELECT counts.*
FROM ({WINDOW_WORD_COUNTS_SQL}) AS counts
ANTI JOIN deny_words
ON deny_words.word = counts.word AND {utc("added_at")} <= window_end
   AND coalesce({utc("removed_at")}, 'infinity') > window_end
"""


def stream_live_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 9-second processing-time windows, which differ between runs."""
    return _replay_words(
        data_dir, LiveClockWordCounts(spark, new_work_folder(spark, "live-words"))
    )


def stream_event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words by event time in 10-minute windows that slide by 4 minutes."""
    return _replay_words(
        data_dir, EventTimeWordCounts(spark, new_work_folder(spark, "event-words"))
    )


EVENT_TIME_WINDOWS_SQL = f"""
SELECT window_start, window_end, word, count(*) AS n FROM {EVENT_WINDOW_WORDS} GROUP BY ALL
"""


def stream_windows_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in event-time windows that close after a grace period; quarantine late rows."""
    job = ClosingWindowWordCounts(spark, new_work_folder(spark, "punctual-words"))
    return _replay_words(data_dir, job)


CLOSING_WINDOWS_SQL = f"""
SELECT window_start, window_end, word, count(*) AS n
FROM {EVENT_WINDOW_WORDS}
WHERE {utc("arrived_at")} < window_end + INTERVAL 10 MINUTES
GROUP BY ALL
"""


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined for arriving late or having no event time.

    Use these to trace missing counts back to their senders.
    """
    job = ClosingWindowWordCounts(spark, new_work_folder(spark, "punctual-words"))
    _replay_words(data_dir, job)
    return job.set_aside()


LATE_MESSAGES_SQL = f"""
SELECT topic_partition, msg_offset, user_id, payload, {utc("ts")} AS ts,
       {utc("arrived_at")} AS arrived_at,
       CASE WHEN ts IS NULL THEN 'no_event_time' ELSE 'late' END AS reason
FROM word_messages
WHERE ts IS NULL OR (topic_partition, msg_offset) IN (
    SELECT topic_partition, msg_offset
    FROM {in_windows("word_messages", "ts", 600, 240)}
    WHERE {utc("arrived_at")} >= window_end + INTERVAL 10 MINUTES)
"""


def stream_distinct_words_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per event-time window without storing the words."""
    return _replay_words(
        data_dir, DistinctWordEstimates(spark, new_work_folder(spark, "vocabulary"))
    )


def stream_denied_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that match the deny list; return their matched words and hit counts."""
    load_deny_list = partial(read_table, spark, data_dir, "deny_words")
    job = MessageScreening(spark, new_work_folder(spark, "screening"), load_deny_list)
    return _replay_words(data_dir, job).select(
        *RECORD_ID, "user_id", "denied_words", "n_hits"
    )


DENIED_MESSAGES_SQL = """
SELECT topic_partition, msg_offset, user_id, list_sort(list(DISTINCT word)) AS denied_words,
       count(*) AS n_hits
FROM (SELECT *, unnest(string_split(payload, ' ')) AS word
      FROM (SELECT DISTINCT * FROM word_messages)) AS words
SEMI JOIN deny_words
ON deny_words.word = words.word AND added_at <= arrived_at
   AND coalesce(removed_at, 'infinity') > arrived_at
WHERE word <> ''
GROUP BY topic_partition, msg_offset, user_id
"""


def stream_clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated messages that contain no denied words."""
    load_deny_list = partial(read_table, spark, data_dir, "deny_words")
    job = MessageScreening(spark, new_work_folder(spark, "screening"), load_deny_list)
    _replay_words(data_dir, job)
    return job.clean_records()


CLEAN_MESSAGES_SQL = f"""
SELECT DISTINCT topic_partition, msg_offset, user_id, payload, {utc("ts")} AS ts,
       {utc("arrived_at")} AS arrived_at
FROM word_messages ANTI JOIN ({DENIED_MESSAGES_SQL}) USING (topic_partition, msg_offset)
"""


def stream_user_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each sender's messages by event time; a late message may merge two sessions."""
    return _replay_words(
        data_dir, UserSessions(spark, new_work_folder(spark, "sessions"), gap)
    )


USER_SESSIONS_SQL = f"""
SELECT user_id, {utc("min(ts)")} AS first_ts, {utc("max(ts)")} AS last_ts, count(*) AS n_messages,
       coalesce(sum(len(regexp_extract_all(payload, '[^ ]+'))), 0)::BIGINT AS n_words
FROM (SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY user_id ORDER BY ts) AS run
      FROM (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts)
                      AS pause
            FROM (SELECT DISTINCT * FROM word_messages)
            WHERE user_id IS NOT NULL AND ts IS NOT NULL))
GROUP BY user_id, run
"""


def stream_word_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each word's baseline count per micro-batch and count the batches where it surged."""
    return _replay_words(
        data_dir, WordSurges(spark, new_work_folder(spark, "word-surges"))
    )


def stream_user_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sender's total rule score, highest message score and latest arrival time."""
    load_rules = partial(read_table, spark, data_dir, "word_rules")
    return _replay_words(
        data_dir,
        SenderScores(spark, new_work_folder(spark, "sender-scores"), load_rules),
    )


SENDER_SCORES_SQL = f"""
SELECT user_id, count(*) AS n_messages, sum(score)::BIGINT AS total_score,
       max(score) AS best_score, {utc("max(arrived_at)")} AS last_arrived_at
FROM word_messages JOIN {SCORED_RECORDS} USING (topic_partition, msg_offset)
GROUP BY user_id
"""


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the deduplicated topic as JSON partitioned by arrival hour, and read it back."""
    return _replay_words(
        data_dir, TopicArchive(spark, new_work_folder(spark, "archive"))
    )


TOPIC_ARCHIVE_SQL = f"""
SELECT DISTINCT topic_partition, msg_offset, user_id, payload, {utc("ts")} AS ts,
       {utc("arrived_at")} AS arrived_at,
       make_timestamp({interval_start("arrived_at", 3_600_000_000)}) AS arrival_hour
FROM word_messages
"""


def _replay_words(data_dir: str, job: StreamJob) -> DataFrame:
    return replay(read_table(job.spark, data_dir, "word_messages"), job)
