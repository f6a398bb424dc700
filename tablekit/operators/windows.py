"""Sliding window assignment and aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.times import SlidingWindows, shift_time

WINDOW_BOUNDS = ("window_start", "window_end")


def assign_windows(df: DataFrame, time_col: str, windows: SlidingWindows) -> DataFrame:
    """Emit each row once per window that contains it, adding ``window_start`` and ``window_end``.

    Rows with a null timestamp are dropped.
    """
    windowed = df.select(windows.around(F.col(time_col)), "*")
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return windowed.withColumns(bounds).drop("window")


def sum_panes_into_windows(
    panes: DataFrame, key: str, windows: SlidingWindows
) -> DataFrame:
    """Roll up the counts ``n`` per ``pane`` and ``key`` into counts per window and ``key``.

    Rows are shuffled before being exploded. This is safe for hot keys, which have only one row per
    pane at this point. Spark's ``window`` would lose the partitioning and trigger another shuffle.
    """
    window_start = F.timestamp_micros("_start")
    return (
        panes.repartition(key)
        .withColumn("_start", F.explode(windows.start_micros(F.col("pane"))))
        .groupBy("_start", key)
        .agg(F.sum("n").alias("n"))
        .select(window_start, shift_time(window_start, windows.length), key, "n")
        .toDF(*WINDOW_BOUNDS, key, "n")
    )
