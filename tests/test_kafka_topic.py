"""Tests for the Kafka source, stubbing the connector with a file stream of synthetic messages."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tablekit.sources.topics import RECORD_SCHEMA, KafkaTopic
from tablekit.streaming.archive import TopicArchive
from tests.support import EPOCH, arrow_table, at, to_multiset

CONNECTOR_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key string, value binary>>"
)
MESSAGES = [
    (
        b"7",
        "caf\xe9 open".encode(),
        "words",
        2,
        2**40,
        at(1),
        1,
        [("other", b"5"), ("sent", b"0")],
    ),
    (b"guest", None, "words", 0, 1, at(2), 1, None),
]


@pytest.fixture
def connector_options(spark, tmp_path, monkeypatch):
    (tmp_path / "broker").mkdir()
    pq.write_table(
        arrow_table(MESSAGES, CONNECTOR_SCHEMA), tmp_path / "broker" / "0.parquet"
    )
    messages_df = spark.readStream.schema(CONNECTOR_SCHEMA).parquet(
        str(tmp_path / "broker")
    )
    captured_options = {}

    def capture_options(reader, **options):
        captured_options.update(options)
        return reader

    monkeypatch.setattr(DataStreamReader, "options", capture_options)
    monkeypatch.setattr(DataStreamReader, "load", lambda _: messages_df)
    return captured_options


def test_options_are_passed_to_connector(spark, connector_options):
    topic = KafkaTopic(
        "broker:9092", "words", "counters", options={"minPartitions": "64"}
    )
    records_df = topic.stream(spark)
    assert (
        records_df.schema.simpleString()
        == StructType.fromDDL(RECORD_SCHEMA).simpleString()
    )
    assert connector_options == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.group.id": "counters",
        "kafka.max.poll.records": 500,
        "subscribe": "words",
        "startingOffsets": "latest",
        "minPartitions": "64",
        "includeHeaders": False,
    }


@pytest.mark.parametrize(
    ("header", "times"), [(None, [at(1), at(2)]), ("sent", [EPOCH, None])]
)
def test_messages_are_decoded_into_records(
    spark, tmp_path, connector_options, header, times
):
    job = TopicArchive(spark, str(tmp_path / "job"))
    topic = KafkaTopic("broker:9092", "words", event_time_header=header)
    job.start(topic, until_caught_up=True).awaitTermination()
    assert to_multiset(job.result().drop("arrival_hour")) == to_multiset(
        [
            (2, 2**40, 7, "caf\xe9 open", times[0], at(1)),
            (0, 1, None, None, times[1], at(2)),
        ]
    )
