"""Word counts over sliding event-time windows. Sender timestamps may be late, ahead or missing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import nonempty_words
from tablekit.functions.times import SlidingWindows, floor_time, shift_time
from tablekit.operators.keyed import count_by_key
from tablekit.operators.windows import WINDOW_BOUNDS, assign_windows
from tablekit.operators.words import explode_words
from tablekit.sources.topics import RECORD_SCHEMA
from tablekit.streaming.arrival_windows import WINDOW_COUNT_SCHEMA
from tablekit.streaming.job import EVENT_WINDOWS, StateJob, StreamJob
from tablekit.streaming.sinks import sum_by_key

GRACE_PERIOD = timedelta(minutes=10)

# 2**14 HyperLogLog registers give a standard error of 0.8% using at most 16 kB per window.
_SKETCH_BITS = 14


class EventTimeWordCounts(StreamJob):
    """Counts words in event-time windows, accepting arbitrarily late records."""

    def __init__(
        self, spark: SparkSession, folder: str, windows: SlidingWindows = EVENT_WINDOWS
    ):
        super().__init__(spark, folder)
        self.windows = windows
        merge = sum_by_key([*WINDOW_BOUNDS, "word"])
        self._counts = self.merge_sink("counts", WINDOW_COUNT_SCHEMA, merge)

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select("ts", "payload")

    def closed_until(self, pane: Column) -> Column:
        """Return a record's cutoff time: windows ending at or before it are closed to the record.

        The default leaves all of the record's windows open.
        """
        return pane

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        pane = floor_time(F.col("ts"), self.windows.pane)
        pane_records = batch_df.select(
            pane.alias("pane"), self.closed_until(pane).alias("closed"), "payload"
        )
        pane_counts = count_by_key(
            explode_words(pane_records, "payload"), "pane", "closed", "word"
        )
        count_deltas = (
            assign_windows(pane_counts, "pane", self.windows)
            .filter(F.col("window_end") > F.col("closed"))
            .groupBy(*WINDOW_BOUNDS, "word")
            .agg(F.sum("n").alias("n"))
        )
        self._counts.add(count_deltas, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class ClosingWindowWordCounts(EventTimeWordCounts):
    """Counts a record in a window only if it arrives before the window's end plus ``grace``.

    Lateness is based on the record's own arrival time. A watermark would make it depend on read
    order, and a single sender whose clock runs ahead would close windows for all senders.
    """

    rule_settings = ("grace",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindows = EVENT_WINDOWS,
        grace: timedelta = GRACE_PERIOD,
    ):
        super().__init__(spark, folder, windows)
        self.grace = grace
        self._late = self.merge_sink("late", f"{RECORD_SCHEMA}, reason string")

    def prepare(self, records: DataFrame) -> DataFrame:
        return records

    def closed_until(self, pane: Column) -> Column:
        # Windows end on pane boundaries, so flooring is safe and on-time records share one cutoff.
        return F.greatest(pane, floor_time(self._deadline(), self.windows.pane))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id)
        is_late = self.windows.first_end(F.col("ts")) <= self._deadline()
        reason = F.when(F.isnull("ts"), "no_event_time").when(is_late, "late")
        self._late.add(
            batch_df.withColumn("reason", reason).filter(F.isnotnull("reason")),
            batch_id,
        )

    def set_aside(self) -> DataFrame:
        """Return the rows that missed at least one window or had no event time, with the reason."""
        return self._late.read()

    def _deadline(self) -> Column:
        return shift_time(F.col("arrived_at"), -self.grace)


class DistinctWordEstimates(StateJob):
    """Estimates each window's distinct non-empty word count with a fixed-size HLL sketch."""

    def __init__(
        self, spark: SparkSession, folder: str, windows: SlidingWindows = EVENT_WINDOWS
    ):
        schema = "window_start timestamp, window_end timestamp, n_words bigint, distinct_estimate bigint"
        super().__init__(spark, folder, schema, keys=WINDOW_BOUNDS)
        self.windows = windows

    def prepare(self, records: DataFrame) -> DataFrame:
        words = explode_words(
            records.select("ts", "payload"), "payload", nonempty_words
        )
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg("word", _SKETCH_BITS))
        return (
            assign_windows(words, "ts", self.windows)
            .groupBy(*WINDOW_BOUNDS)
            .agg(F.count("*").alias("n_words"), estimate.alias("distinct_estimate"))
        )

    def settings(self) -> dict[str, str]:
        # By default a task falls back to sort-based aggregation at 128 windows, a threshold that
        # is exceeded when sender clocks are skewed.
        fallback_settings = {
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
        }
        return super().settings() | fallback_settings
