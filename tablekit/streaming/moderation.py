"""Streaming jobs that apply a deny list and word scoring rules to a message topic.

Both are passed as loader functions and reloaded for every batch, so they can change while a job
runs. A deny list entry blocks a ``word`` from ``added_at`` (inclusive) to ``removed_at``
(exclusive).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import nonempty_words
from tablekit.functions.times import SlidingWindows, shift_time
from tablekit.operators.joins import lookup_join
from tablekit.operators.words import MAX_INLINE_WORDS, score_texts, with_matches
from tablekit.sources.topics import RECORD_SCHEMA
from tablekit.streaming.arrival_windows import (
    OutputAction,
    WindowWordCounts,
    explode_window_starts,
)
from tablekit.streaming.job import ARRIVAL_WINDOWS, StreamJob
from tablekit.streaming.redeliveries import SeenRecords
from tablekit.streaming.sinks import sum_by_key

Loader = Callable[[], DataFrame]

_ENTRY_COLUMNS = ("word", "added_at", "removed_at")


def drop_denied_words(
    words: DataFrame, time_col: str, deny_list: DataFrame
) -> DataFrame:
    """Drop the rows whose ``word`` is on the deny list as of ``time_col``."""
    is_active = _is_active_at(F.col("period"), time_col)
    return lookup_join(
        words, _deny_periods(deny_list), ["word"], "left_anti", where=is_active
    )


def with_denied_words(
    records: DataFrame, deny_list: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
) -> DataFrame:
    """Add each payload's sorted ``denied_words`` as of arrival time and match count ``n_hits``."""

    def is_denied(match: Column) -> Column:
        return F.exists(
            match["periods"], lambda period: _is_active_at(period, "arrived_at")
        )

    periods_by_word = (
        _deny_periods(deny_list)
        .groupBy("word")
        .agg(F.collect_set("period").alias("periods"))
    )
    tokenized = records.withColumn("_words", nonempty_words(F.col("payload")))
    return (
        with_matches(tokenized, "_words", periods_by_word, max_inline_words)
        .withColumn("_hits", F.filter("matches", is_denied)["word"])
        .withColumn("denied_words", F.sort_array(F.array_distinct("_hits")))
        .withColumn("n_hits", F.size("_hits").cast("bigint"))
        .drop("_words", "matches", "_hits")
    )


def _net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_ENTRY_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def _deny_periods(deny_list: DataFrame, *extra_cols: str) -> DataFrame:
    period = F.struct(
        *(F.unix_micros(bound).alias(bound) for bound in ("added_at", "removed_at"))
    )
    return deny_list.filter(F.isnotnull("word")).select(
        "word", period.alias("period"), *extra_cols
    )


def _is_active_at(period: Column, time_col: str) -> Column:
    time_micros = F.unix_micros(time_col)
    removed_at = period["removed_at"]
    return (period["added_at"] <= time_micros) & (
        removed_at.isNull() | (removed_at > time_micros)
    )


class AllowedWordWindows(WindowWordCounts):
    """Publishes window counts, excluding words on the deny list as of the window's end.

    Denied words are still counted in the panes, so the filter always applies to a complete window.
    Each batch records the deny list changes and republishes the earlier windows they affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_deny_list: Loader,
        windows: SlidingWindows = ARRIVAL_WINDOWS,
        action: OutputAction | None = None,
    ):
        super().__init__(spark, folder, windows, action)
        self._load_deny_list = load_deny_list
        schema = "word string, added_at timestamp, removed_at timestamp, change bigint"
        self._changes = self.merge_sink(
            "list-changes", schema, sum_by_key(_ENTRY_COLUMNS)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = (
            self._load_deny_list()
            .select(*_ENTRY_COLUMNS)
            .distinct()
            .withColumn("change", F.lit(1))
        )
        retractions = self._changes.unmerged(before=batch_id).withColumn(
            "change", -F.col("change")
        )
        self._changes.add(_net_changes(snapshot.union(retractions)), batch_id)
        super().write_batch(batch_df, batch_id)

    def changed_windows(self, batch_id: int) -> DataFrame:
        batch_windows = super().changed_windows(batch_id)
        changes = self._changes.batch(batch_id)
        if batch_id == 0 or changes.isEmpty():
            return batch_windows
        panes = lookup_join(
            self._panes.words(), changes.select("word"), ["word"], "left_semi"
        )
        end = shift_time(F.col("window_start"), self.windows.length)
        words = (
            explode_window_starts(panes, self.windows)
            .distinct()
            .withColumn("window_end", end)
        )
        is_active = _is_active_at(F.col("period"), "window_end")
        affected_windows = (
            lookup_join(
                words,
                _deny_periods(changes, "change"),
                ["word"],
                "inner",
                where=is_active,
            )
            .groupBy("window_start", "word")
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )
        return batch_windows.union(affected_windows.select("window_start"))

    def report(self, counts: DataFrame) -> DataFrame:
        # Use the stored deny list instead of reloading it, so batch replays are deterministic.
        allowed = drop_denied_words(
            counts, "window_end", _net_changes(self._changes.unmerged())
        )
        tombstones = counts.select("window_start").distinct()
        return allowed.unionByName(tombstones, allowMissingColumns=True)


class MessageScreening(StreamJob):
    """Deduplicates records and quarantines those containing a word denied at arrival time.

    All other records go to a clean output. Both outputs come from a single write, so a deny list
    change between a crash and the replay cannot route a record to both outputs or to neither.
    """

    def __init__(self, spark: SparkSession, folder: str, load_deny_list: Loader):
        super().__init__(spark, folder)
        self._load_deny_list = load_deny_list
        self._seen = SeenRecords(self)
        schema = (
            f"{RECORD_SCHEMA}, denied_words array<string>, n_hits bigint, output string"
        )
        self._outputs = self.merge_sink("screened", schema, subfolder_by="output")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        records = self._seen.first_deliveries(batch_df, batch_id)
        screened = with_denied_words(records, self._load_deny_list())
        output = F.when(F.col("n_hits") > 0, "quarantine").otherwise("clean")
        self._outputs.add(screened.withColumn("output", output), batch_id)

    def result(self) -> DataFrame:
        """Return the quarantined records with their ``denied_words`` and ``n_hits``."""
        return self._output("quarantine")

    def clean_records(self) -> DataFrame:
        """Return the records that contained no denied words."""
        return self._output("clean").drop("denied_words", "n_hits")

    def _output(self, name: str) -> DataFrame:
        return self._outputs.read().filter(F.col("output") == name).drop("output")


class SenderScores(StreamJob):
    """Tracks each sender's message count, total and maximum rule score, and latest arrival time.

    Every field merges by sum or max, so each task can partially aggregate a high-volume sender's
    messages. A per-key update function would process them all in a single task.
    """

    def __init__(self, spark: SparkSession, folder: str, load_rules: Loader):
        super().__init__(spark, folder)
        self._load_rules = load_rules
        schema = (
            "user_id bigint, n_messages bigint, total_score bigint, best_score bigint, "
            "last_arrived_at timestamp"
        )
        merge = sum_by_key(["user_id"], highest=["best_score", "last_arrived_at"])
        self._state = self.merge_sink("state", schema, merge)

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select("user_id", "arrived_at", "payload")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        scored = score_texts(batch_df, "payload", self._load_rules())
        sender_stats = scored.groupBy("user_id").agg(
            F.count("*").alias("n_messages"),
            F.sum("score").alias("total_score"),
            F.max("score").alias("best_score"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        self._state.add(sender_stats, batch_id)

    def result(self) -> DataFrame:
        return self._state.read()
