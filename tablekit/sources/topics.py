"""Streaming sources for message topics, backed by Kafka or a folder of incoming files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ts is the sender's event time; arrived_at is the broker's ingestion time.
RECORD_SCHEMA = (
    "topic_partition int, msg_offset bigint, user_id bigint, payload string, "
    "ts timestamp, arrived_at timestamp"
)
# Deduplication key: rows that share it are deliveries of one record, identical in every column.
RECORD_ID = ("topic_partition", "msg_offset")

# By default Spark ignores files more than a week older than the latest file.
_UNLIMITED_FILE_AGE = "10000000d"


class Topic(Protocol):
    """A message source that streaming jobs can subscribe to."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the topic as a streaming DataFrame with ``RECORD_SCHEMA``."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic whose records arrive as Parquet files anywhere under ``folder``.

    Each file is processed once regardless of its modification time, so the job tracks every file
    name. Producers must write to a name starting with ``_`` or ``.`` and rename it when complete.
    """

    folder: str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from both existing and newly arriving files."""
        reader = spark.readStream.schema(RECORD_SCHEMA)
        reader = reader.options(
            recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.folder)


@dataclass(frozen=True)
class NamedTopics:
    """Multiple topics for one job. Offsets are tracked per topic, so one may run ahead."""

    topics: Mapping[str, Topic]

    def stream(self, spark: SparkSession) -> DataFrame:
        """Union all topics, adding a ``topic`` column with each record's topic name."""
        streams = (
            topic.stream(spark).withColumn("topic", F.lit(name))
            for name, topic in sorted(self.topics.items())
        )
        return reduce(DataFrame.unionByName, streams)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with text values, keyed by sender ID. Requires Spark's Kafka connector.

    Kafka stores one timestamp per record, which becomes ``arrived_at``. It is also used for ``ts``
    unless ``event_time_header`` names a header containing the event time in epoch milliseconds.
    ``options``, such as credentials, are passed through to the connector.
    """

    bootstrap_servers: str
    name: str
    group_id: str | None = None
    starting_offsets: str = "latest"
    max_poll_records: int = 500
    max_records_per_batch: int | None = None
    event_time_header: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe and decode records. Offsets are stored in the checkpoint, not in the broker."""
        kafka_options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.group.id": self.group_id,
            "kafka.max.poll.records": self.max_poll_records,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": self.max_records_per_batch,
            # Split high-volume topic partitions across multiple tasks.
            "minPartitions": spark.sparkContext.defaultParallelism,
            "includeHeaders": self.event_time_header is not None,
            **self.options,
        }
        reader_options = {
            key: value for key, value in kafka_options.items() if value is not None
        }
        messages_df = spark.readStream.format("kafka").options(**reader_options).load()
        return messages_df.select(
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            _parse_bigint(F.col("key")).alias("user_id"),
            F.col("value").cast("string").alias("payload"),
            self._event_time().alias("ts"),
            F.col("timestamp").alias("arrived_at"),
        )

    def _event_time(self) -> Column:
        if self.event_time_header is None:
            return F.col("timestamp")
        matches = F.filter(
            "headers", lambda header: header["key"] == self.event_time_header
        )
        return F.timestamp_millis(
            _parse_bigint(F.try_element_at(matches, F.lit(-1))["value"])
        )


def _parse_bigint(column: Column) -> Column:
    return column.cast("string").try_cast("bigint")
