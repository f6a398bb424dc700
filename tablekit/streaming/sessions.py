"""Event-time sessionization of user activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.text import nonempty_words
from tablekit.functions.times import interval_number, shift_time
from tablekit.sources.topics import RECORD_ID
from tablekit.streaming.job import StreamJob
from tablekit.streaming.redeliveries import SeenRecords

SESSION_GAP = timedelta(minutes=10)


class UserSessions(StreamJob):
    """Groups each user's records into sessions separated by more than ``gap`` of inactivity.

    Each record is counted once, however late it arrives, and may extend a session or merge two.
    Spark's session windows would require a watermark and shuffle all of a user's records to one
    task. Instead, each batch stores a partial session per user and ``gap``-sized time bucket, which
    allows map-side aggregation. Partial sessions within ``gap`` of each other are merged on read or
    during compaction.
    """

    rule_settings = ("gap",)

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        if gap <= timedelta(0):
            raise ValueError("the gap must be positive")
        super().__init__(spark, folder)
        self.gap = gap
        self._seen = SeenRecords(self)
        schema = (
            "user_id bigint, first_ts timestamp, last_ts timestamp, n_messages bigint, "
            "n_words bigint"
        )
        self._sessions = self.merge_sink("sessions", schema, self._join_stretches)

    def prepare(self, records: DataFrame) -> DataFrame:
        n_words = F.coalesce(F.array_size(nonempty_words(F.col("payload"))), F.lit(0))
        valid_df = records.dropna(subset=["user_id", "ts"])
        return valid_df.select(
            *RECORD_ID, "arrived_at", "user_id", "ts", n_words.alias("n_words")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        time_bucket = interval_number(F.col("ts"), self.gap).alias("interval")
        records = self._seen.first_deliveries(batch_df, batch_id)
        partial_sessions_df = records.groupBy("user_id", time_bucket).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_messages"),
            F.sum("n_words").alias("n_words"),
        )
        self._sessions.add(partial_sessions_df.drop("interval"), batch_id)

    def result(self) -> DataFrame:
        """Return all sessions so far, including those that are still open."""
        return self._sessions.read()

    def _join_stretches(self, partial_sessions_df: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("first_ts")
        prev_max_ts = F.max("last_ts").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("first_ts") > shift_time(prev_max_ts, self.gap)
        agg_fns = {
            "first_ts": F.min,
            "last_ts": F.max,
            "n_messages": F.sum,
            "n_words": F.sum,
        }
        return (
            partial_sessions_df.withColumn("opens", is_new_session)
            .withColumn("session", F.count_if("opens").over(user_window))
            .groupBy("user_id", "session")
            .agg(
                *(
                    fn(name).alias(name)
                    for name, fn in {**agg_fns, "batch_id": F.max}.items()
                )
            )
            .drop("session")
        )
