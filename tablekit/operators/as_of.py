"""As-of join that matches each row to earlier events with the same key, without a range join."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.times import interval_number
from tablekit.operators.joins import salted_join

DEFAULT_SLICE_WIDTH = timedelta(seconds=10)


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    slice_width: timedelta = DEFAULT_SLICE_WIDTH,
) -> DataFrame:
    """Add ``n_events`` and ``latest`` for events with the same ``key`` at or before ``time_col``.

    ``latest`` is a struct of ``time_col`` and the remaining columns of ``events``, which break ties
    in column order, highest value first. It is null if no event matches. Null keys and timestamps
    never match.

    Each key's timeline is partitioned into time slices, seeded with the totals of earlier slices.
    Even for a hot key, a task only sorts one slice's distinct timestamps, or one row per slice.
    """
    payload_cols = [name for name in events.columns if name not in (key, time_col)]
    event_structs = events.select(
        key, time_col, F.struct(time_col, *payload_cols).alias("event")
    )
    timeline = event_structs.unionByName(
        df.select(key, time_col), allowMissingColumns=True
    )
    is_queried = F.bool_or(F.isnull("event")).alias("is_asked")
    # Both consumers below read all rows and columns of this shuffle, so Spark reuses the exchange.
    per_timestamp = (
        timeline.dropna(subset=[key, time_col])
        .groupBy(key, time_col)
        .agg(F.count("event").alias("n"), F.max("event").alias("event"), is_queried)
        .withColumn("slice", interval_number(F.col(time_col), slice_width))
        .repartition(key, "slice")
    )
    prior_slices = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_slice = per_timestamp.groupBy(key, "slice").agg(
        F.sum(F.sum("n")).over(prior_slices).alias("n_before"),
        F.max(F.max("event")).over(prior_slices).alias("event_before"),
        F.max(F.when(F.col("is_asked"), F.col(time_col))).alias("last_asked"),
    )
    prior_totals = per_slice.filter("last_asked IS NOT NULL AND n_before > 0").drop(
        "last_asked"
    )
    running_window = Window.partitionBy(key, "slice").orderBy(time_col)
    # Apply the window before the join so that the join can reuse its sort order.
    running_totals = per_timestamp.withColumns(
        {
            "n": F.sum("n").over(running_window),
            "event": F.max("event").over(running_window),
        }
    ).filter("is_asked")
    matches = running_totals.join(prior_totals, [key, "slice"], "left").select(
        key,
        time_col,
        (F.coalesce("n_before", F.lit(0)) + F.col("n")).alias("n_events"),
        F.coalesce("event", "event_before").alias("latest"),
    )
    return salted_join(df, matches, [key, time_col], "left").fillna({"n_events": 0})
