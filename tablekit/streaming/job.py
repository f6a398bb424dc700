"""Base classes for streaming jobs, with a common checkpoint and output layout and startup logic."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablekit.functions.times import SlidingWindows, to_micros
from tablekit.session import default_settings, is_local
from tablekit.sources.topics import Topic
from tablekit.storage import FileStore
from tablekit.streaming.sinks import READER_LEASE, Merge, MergeSink, keep_all, upsert

BATCH_INTERVAL = timedelta(seconds=3)
ARRIVAL_WINDOWS = SlidingWindows(
    length=timedelta(seconds=9), slide=timedelta(seconds=3)
)
EVENT_WINDOWS = SlidingWindows(length=timedelta(minutes=10), slide=timedelta(minutes=4))

_STATE_STORE = "spark.sql.streaming.stateStore"
_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"


class StreamJob(ABC):
    """A streaming job that consumes a topic and stores its checkpoint and tables under ``folder``.

    Instances do not track progress in memory. A new instance on the same folder resumes from the
    last checkpoint, and can read :meth:`result` while the job runs elsewhere.
    """

    interval = BATCH_INTERVAL
    output_mode = "append"
    windows: SlidingWindows | None = None
    # Attributes besides ``windows`` that affect the result and so cannot change across restarts.
    rule_settings: tuple[str, ...] = ()
    reader_lease = READER_LEASE

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = FileStore(spark, folder).qualified(folder)
        self._merge_sinks: list[MergeSink] = []

    def merge_sink(
        self, name: str, schema: str, merge: Merge = keep_all, **layout_options: str
    ) -> MergeSink:
        """Open the table ``name`` in the job's folder and register it for :meth:`compact`."""
        folder = f"{self.folder}/{name}"
        lease = self.reader_lease
        sink = MergeSink(
            self.spark, folder, schema, merge, reader_lease=lease, **layout_options
        )
        self._merge_sinks.append(sink)
        return sink

    def compact(self) -> None:
        """Compact the tables of a long-running job. Safe to call while the job is running."""
        for sink in self._merge_sinks:
            sink.compact()

    def prepare(self, records: DataFrame) -> DataFrame:
        """Transform the stream of records into the rows that :meth:`write_batch` receives."""
        return records

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent: the last batch is replayed after a crash."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all batches written so far."""

    def settings(self) -> dict[str, str]:
        """Return the job's default Spark settings, used unless the session already sets them."""
        if not self.folder.startswith("file:"):
            return {}
        # On a local disk, the default checkpoint file manager spawns several processes per rename.
        manager = (
            f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        return {"spark.sql.streaming.checkpointFileManagerClass": manager}

    def start(
        self,
        topic: Topic,
        *,
        until_caught_up: bool = False,
        after_batch: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Start or resume the job, running indefinitely or until the topic's backlog is processed.

        ``after_batch`` is called with each batch ID after the write, before the checkpoint commit.
        """
        self._claim_folder()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.write_batch(batch_df, batch_id)
            if after_batch:
                after_batch(batch_id)

        writer = (
            self.prepare(topic.stream(self.spark))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
        )
        if until_caught_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{to_micros(self.interval)} microseconds"
            )
        with default_settings(self.spark, self.settings()):
            return writer.start()

    def _claim_folder(self) -> None:
        """Record the job's class, windows and rule settings in its folder.

        Raise ``ValueError`` if they differ from a previous run, whose data would be incompatible.
        """
        durations = (self.windows.length, self.windows.slide) if self.windows else ()
        rules = (
            f"{name}={_format_setting(getattr(self, name))}"
            for name in self.rule_settings
        )
        signature = "-".join(
            [type(self).__name__, *map(_format_setting, durations), *rules]
        )
        store = FileStore(self.spark, self.folder)
        marker_path = f"{self.folder}/started-as"
        for stored_signature in store.names(marker_path):
            if stored_signature != signature:
                raise ValueError(
                    f"{self.folder} was started as {stored_signature}, not as {signature}"
                )
        store.make_folder(f"{marker_path}/{signature}")


class StateJob(StreamJob):
    """A job whose :meth:`prepare` aggregates in Spark's state store.

    After each batch, the updated keys are upserted into a table for downstream readers.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, folder)
        self._table = self.merge_sink("table", schema, upsert(keys))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._table.add(batch_df, batch_id):
            # State is committed as the batch is consumed, so a replayed batch must be consumed too.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self._table.read()

    def settings(self) -> dict[str, str]:
        rocksdb_provider = f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider"
        settings = super().settings() | {
            # State never expires, so it must be stored on disk and checkpointed incrementally.
            f"{_STATE_STORE}.providerClass": rocksdb_provider,
            f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
            f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        if is_local(self.spark):
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        return settings


def _format_setting(setting: object) -> str:
    return (
        f"{setting.total_seconds()}s"
        if isinstance(setting, timedelta)
        else str(setting)
    )
