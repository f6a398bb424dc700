"""Word counts over tumbling and sliding windows of arrival time.

Redelivered records keep their original arrival time and must still count, so windows never close.
That rules out a watermark, and the state store would grow without bound. Counts are instead stored
per pane in Parquet, where old panes are only read when a new record requires them.
"""

import heapq
from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.text import nonempty_words, split_words
from tablekit.functions.times import SlidingWindows, floor_time, to_micros
from tablekit.operators.joins import lookup_join
from tablekit.operators.keyed import count_by_key
from tablekit.operators.windows import sum_panes_into_windows
from tablekit.operators.words import Splitter, explode_words
from tablekit.streaming.job import ARRIVAL_WINDOWS, BATCH_INTERVAL, StreamJob
from tablekit.streaming.sinks import sum_by_key, replace_groups

WINDOW_COUNT_SCHEMA = (
    "window_start timestamp, window_end timestamp, word string, n bigint"
)

# Size limits for the predicate that prunes the history scan. They never affect results.
_MAX_LISTED_STARTS = 20_000
_MAX_SKIPPED_GAPS = 16

OutputAction = Callable[[DataFrame, int], object]
Period = tuple[int, int]


def count_words_per_pane(
    records: DataFrame, pane_width: timedelta, tokenizer: Splitter = split_words
) -> DataFrame:
    """Return the count ``n`` of each ``word`` per ``pane``, a fixed interval of arrival time."""
    pane = floor_time(F.col("arrived_at"), pane_width).alias("pane")
    words = explode_words(records.select(pane, "payload"), "payload", tokenizer)
    return count_by_key(words, "pane", "word")


class PaneCounts:
    """Persisted per-pane word counts, from which any window can be aggregated."""

    def __init__(self, job: StreamJob, pane_width: timedelta, tokenizer: Splitter):
        schema = "pane timestamp, word string, n bigint"
        self._counts = job.merge_sink(
            "panes", schema, sum_by_key(["pane", "word"]), cluster_by="pane"
        )
        self._width = pane_width
        self._split = tokenizer

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Compute and store the per-pane word counts for one micro-batch."""
        self._counts.add(
            count_words_per_pane(records, self._width, self._split), batch_id
        )

    def read(self) -> DataFrame:
        """Return the counts merged across all batches."""
        return self._counts.read()

    def windows_touched_by(self, batch_id: int, windows: SlidingWindows) -> DataFrame:
        """Return each ``window_start`` affected by a stored batch, without deduplicating."""
        return explode_window_starts(
            self._counts.batch(batch_id).select("pane").distinct(), windows
        )

    def words(self) -> DataFrame:
        """Return every stored ``pane`` and ``word`` pair, without deduplicating."""
        return self._counts.unmerged().select("pane", "word")

    def window_counts(self, starts: DataFrame, windows: SlidingWindows) -> DataFrame:
        """Return complete counts for only the windows whose ``window_start`` is in ``starts``.

        A few time ranges covering ``starts`` prune most of the history scan. If those ranges may
        include other windows, semi-joins remove the unneeded panes before aggregation and the
        unrequested windows after it.
        """
        starts = starts.select("window_start").distinct()
        periods, is_exact = _covering_periods(starts, windows.slide)
        last_pane_offset = to_micros(windows.length - self._width)
        panes = self._counts.unmerged()
        panes = panes.filter(
            _in_any_period("pane", [(lo, hi + last_pane_offset) for lo, hi in periods])
        )
        if is_exact:
            counts = sum_panes_into_windows(panes, "word", windows)
            return counts.filter(_in_any_period("window_start", periods))
        start = F.unix_micros("window_start")
        pane_starts = F.explode(
            F.sequence(start, start + last_pane_offset, F.lit(to_micros(self._width)))
        )
        required_panes = (
            starts.select(pane_starts)
            .select(F.timestamp_micros("col").alias("pane"))
            .distinct()
        )
        panes = lookup_join(panes, required_panes, ["pane"], "left_semi")
        counts = sum_panes_into_windows(panes, "word", windows)
        return lookup_join(counts, starts, ["window_start"], "left_semi")


def explode_window_starts(panes: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Replace ``pane`` with ``window_start``, emitting one row per window containing the pane."""
    starts = panes.withColumn("pane", F.explode(windows.start_micros(F.col("pane"))))
    return starts.withColumn("window_start", F.timestamp_micros("pane")).drop("pane")


def _covering_periods(starts: DataFrame, slide: timedelta) -> tuple[list[Period], bool]:
    """Return a few ranges covering the distinct window starts, and whether the cover is exact."""
    start_micros = starts.select(F.unix_micros("window_start").alias("at"))
    sorted_starts = [
        row.at for row in start_micros.orderBy("at").take(_MAX_LISTED_STARTS + 1)
    ]
    if len(sorted_starts) > _MAX_LISTED_STARTS:
        return [tuple(start_micros.agg(F.min("at"), F.max("at")).collect()[0])], False
    gaps = [
        gap for gap in pairwise(sorted_starts) if gap[1] - gap[0] > to_micros(slide)
    ]
    largest_gaps = heapq.nlargest(
        _MAX_SKIPPED_GAPS, gaps, key=lambda gap: gap[1] - gap[0]
    )
    bounds = sorted(chain(sorted_starts[:1], *largest_gaps, sorted_starts[-1:]))
    return list(zip(bounds[::2], bounds[1::2])), len(largest_gaps) == len(gaps)


def _in_any_period(time_col: str, periods: Sequence[Period]) -> Column:
    """Return whether ``time_col`` is in any period. Bounds are inclusive epoch microseconds."""
    predicates = (
        f"{time_col} >= timestamp_micros({lo}) AND {time_col} <= timestamp_micros({hi})"
        for lo, hi in periods
    )
    return F.expr(" OR ".join(predicates) or "false")


class IntervalWordCounts(StreamJob):
    """Counts words in tumbling windows of arrival time."""

    def __init__(
        self, spark: SparkSession, folder: str, interval: timedelta = BATCH_INTERVAL
    ):
        super().__init__(spark, folder)
        self.interval = interval
        self.windows = SlidingWindows(length=interval, slide=interval)
        self._panes = PaneCounts(self, interval, split_words)

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select("arrived_at", "payload")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._panes.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._panes.read().withColumnRenamed("pane", "batch_start")


class WindowWordCounts(StreamJob):
    """Publishes the complete word counts of every window updated by a micro-batch.

    A window's latest output replaces its previous rows. ``action`` is called with the published
    rows and the batch ID. After a crash it receives the same rows and ID again, so it should be
    idempotent per batch ID. Subclasses can override :meth:`report` to customize the output.
    """

    report_schema = WINDOW_COUNT_SCHEMA
    split = staticmethod(split_words)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindows = ARRIVAL_WINDOWS,
        action: OutputAction | None = None,
    ):
        windows.require_multiple_of(self.interval)
        super().__init__(spark, folder)
        self.windows = windows
        self._action = action
        self._panes = PaneCounts(self, windows.pane, self.split)
        overwrite_windows = replace_groups("window_start")
        self._reports = self.merge_sink(
            "reports", self.report_schema, overwrite_windows
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select("arrived_at", "payload")

    def report(self, counts: DataFrame) -> DataFrame:
        """Transform complete window counts into the rows to publish. Called for every batch.

        A row with a null ``n`` is a tombstone: it is excluded from the output, but lets a window
        with nothing left to publish replace its previous rows.
        """
        return counts

    def changed_windows(self, batch_id: int) -> DataFrame:
        """Return the ``window_start`` of each window to publish for a stored batch."""
        return self._panes.windows_touched_by(batch_id, self.windows)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._panes.add(batch_df, batch_id)
        counts = self._panes.window_counts(self.changed_windows(batch_id), self.windows)
        self._reports.add(self.report(counts), batch_id)
        if self._action:
            self._action(
                self._reports.batch(batch_id).filter(F.isnotnull("n")), batch_id
            )

    def result(self) -> DataFrame:
        return self._reports.read().filter(F.isnotnull("n"))


class TopWords(WindowWordCounts):
    """Publishes each window's ``limit`` most frequent non-empty words, breaking ties by word."""

    report_schema = "window_start timestamp, row_no int, word string, n bigint"
    split = staticmethod(nonempty_words)
    rule_settings = ("limit",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindows = ARRIVAL_WINDOWS,
        limit: int = 10,
        action: OutputAction | None = None,
    ):
        super().__init__(spark, folder, windows, action)
        self.limit = limit

    def report(self, counts: DataFrame) -> DataFrame:
        # Spark also applies the limit per task, so large windows are truncated before the shuffle.
        rank_spec = Window.partitionBy("window_start").orderBy(F.desc("n"), "word")
        row_no = F.row_number().over(rank_spec).alias("row_no")
        ranked = counts.select("window_start", row_no, "word", "n")
        return ranked.filter(F.col("row_no") <= self.limit)
