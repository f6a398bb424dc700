"""Streaming job that archives a topic as JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.times import HOUR, floor_time, utc_hour_label
from tablekit.sources.json_lines import append_json, read_json
from tablekit.sources.topics import RECORD_SCHEMA
from tablekit.storage import FileStore
from tablekit.streaming.job import StreamJob
from tablekit.streaming.redeliveries import SeenRecords


class TopicArchive(StreamJob):
    """Appends each record exactly once to ``archive/hour=<UTC arrival hour>`` in the job's folder.

    Each micro-batch is staged atomically in an outbox, then its files are moved to their hourly
    partitions. Replays are idempotent: they reuse the outbox and move only the remaining files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.archive = f"{folder}/archive"
        self._seen = SeenRecords(self)
        self._store = FileStore(spark, folder)
        self._store.make_folder(self.archive)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_outbox, outbox = (
            f"{self.folder}/outbox/{i:012d}" for i in (batch_id - 1, batch_id)
        )
        self._store.retract(previous_outbox)
        if not self._store.exists(outbox):
            deduped_df = self._seen.first_deliveries(batch_df, batch_id)
            hour = utc_hour_label(F.col("arrived_at"))
            with self._store.publishing(outbox) as staging_path:
                append_json(
                    deduped_df.withColumn("hour", hour),
                    staging_path,
                    subfolder_by="hour",
                )
        for partition_dir in self._store.names(outbox):
            for file_name in self._store.names(f"{outbox}/{partition_dir}"):
                relative_path = f"{partition_dir}/{file_name}"
                self._store.rename(
                    f"{outbox}/{relative_path}", f"{self.archive}/{relative_path}"
                )

    def result(self) -> DataFrame:
        """Return the archived records with their ``arrival_hour``."""
        records_df = read_json(self.spark, self.archive, RECORD_SCHEMA)
        return records_df.withColumn(
            "arrival_hour", floor_time(F.col("arrived_at"), HOUR)
        )
