"""Stateful streaming word counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.text import nonempty_words
from tablekit.functions.times import SlidingWindows, to_micros
from tablekit.operators.keyed import count_by_key
from tablekit.operators.windows import WINDOW_BOUNDS, sum_panes_into_windows
from tablekit.operators.words import count_words, explode_words
from tablekit.streaming.arrival_windows import WINDOW_COUNT_SCHEMA, count_words_per_pane
from tablekit.streaming.custom_state import CustomState
from tablekit.streaming.job import ARRIVAL_WINDOWS, BATCH_INTERVAL, StateJob, StreamJob
from tablekit.streaming.sinks import sum_by_key


class RunningWordCount(StateJob):
    """Tracks each word's cumulative count ``n`` since the job first started."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "word string, n bigint", keys=["word"])

    def prepare(self, records: DataFrame) -> DataFrame:
        return count_words(records, "payload")


class WindowedWordState(StateJob):
    """Sums each word's counts across all sliding windows into a ``total``.

    Windows overlap, so an occurrence is counted once for each window that contains it. To count it
    only once, use :class:`RunningWordCount`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindows = ARRIVAL_WINDOWS,
        interval: timedelta = BATCH_INTERVAL,
    ):
        windows.require_multiple_of(interval)
        super().__init__(spark, folder, "word string, total bigint", keys=["word"])
        self.windows = windows
        self.interval = interval

    def prepare(self, records: DataFrame) -> DataFrame:
        n_windows = F.size(self.windows.start_micros(F.col("arrived_at"))).alias(
            "n_windows"
        )
        valid_df = records.filter(F.isnotnull("arrived_at")).select(
            n_windows, "payload"
        )
        words_df = explode_words(valid_df, "payload")
        return words_df.groupBy("word").agg(F.sum("n_windows").alias("total"))


class WordStateHistory(StreamJob):
    """Tracks each word's count (``added``) and running ``total`` per sliding window.

    Only the per-window counts are stored; running totals are computed on read. If totals were
    stored, one late record would force a rewrite of all subsequent rows for its words.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindows = ARRIVAL_WINDOWS,
    ):
        super().__init__(spark, folder)
        self.windows = windows
        schema = "window_end timestamp, word string, added bigint"
        # One row per word and window limits skew. The running totals reuse the same shuffle.
        merge = sum_by_key(["window_end", "word"])
        self._history = self.merge_sink(
            "history", schema, lambda df: merge(_repartition_by_word(df))
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select("arrived_at", "payload")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        panes = count_words_per_pane(batch_df, self.windows.pane)
        counts = sum_panes_into_windows(panes, "word", self.windows)
        self._history.add(
            counts.select("window_end", "word", F.col("n").alias("added")), batch_id
        )

    def result(self) -> DataFrame:
        word_window = Window.partitionBy("word").orderBy("window_end")
        running_total = F.sum("added").over(
            word_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._history.read().withColumn("total", running_total)


def _repartition_by_word(df: DataFrame) -> DataFrame:
    return df.repartition("word")


class LiveClockWordCounts(StateJob):
    """Counts words in sliding processing-time windows.

    The batch timestamp is checkpointed with the offsets, so a replayed batch falls in the same
    windows. Processing time has no late data, so the watermark can safely evict old window state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindows = ARRIVAL_WINDOWS,
    ):
        windows.require_multiple_of(self.interval)
        super().__init__(
            spark, folder, WINDOW_COUNT_SCHEMA, keys=[*WINDOW_BOUNDS, "word"]
        )
        self.windows = windows

    def prepare(self, records: DataFrame) -> DataFrame:
        watermarked_df = records.select(
            F.current_timestamp().alias("read_at"), "payload"
        ).withWatermark("read_at", f"{to_micros(self.windows.length)} microseconds")
        window = self.windows.around(F.col("read_at"))
        return count_by_key(
            explode_words(watermarked_df, "payload"), window, "word"
        ).selectExpr(
            "window.start AS window_start", "window.end AS window_end", "word", "n"
        )


class WordSurges(CustomState):
    """Counts the batches in which a word's count exceeds twice its baseline ``level``.

    The baseline is an exponential moving average (alpha = 0.5), initialized to the word's count in
    its first batch and updated only by batches that contain the word.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "level double, n_batches bigint, n_surges bigint"
        super().__init__(spark, folder, _occurrences, _update_surge_state, schema)

    def result(self) -> DataFrame:
        return super().result().withColumnRenamed("key", "word")


def _occurrences(records: DataFrame) -> DataFrame:
    words_df = explode_words(records.select("payload"), "payload", nonempty_words)
    return words_df.select(F.col("word").alias("key"), F.lit(1).alias("amount"))


def _update_surge_state(state: tuple | None, n: int) -> tuple:
    baseline, n_batches, n_surges = state or (n, 0, 0)
    return (baseline + n) / 2, n_batches + 1, n_surges + (n > 2 * baseline)
