"""Parquet sinks with exactly-once micro-batch writes."""

import math
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.joins import lookup_join
from tablekit.storage import FileStore, write_parquet

FAN_IN = 16
READER_LEASE = timedelta(minutes=10)

_MAX_RUN_LENGTH = 1 << 25
_LAST_READ = "_last_read"

Merge = Callable[[DataFrame], DataFrame]


def keep_all(rows: DataFrame) -> DataFrame:
    """Append-only merge function: return the rows of all batches unchanged."""
    return rows


def sum_by_key(keys: Sequence[str], highest: Sequence[str] = ()) -> Merge:
    """Return a merge function that, per key, takes the max of ``highest`` and sums the rest."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in keys]
        agg_fns = {
            name: F.max if name in (*highest, "batch_id") else F.sum
            for name in value_cols
        }
        return rows.groupBy(*keys).agg(
            *(fn(name).alias(name) for name, fn in agg_fns.items())
        )

    return merge


def upsert(keys: Sequence[str]) -> Merge:
    """Return a merge function that keeps the row from the latest batch for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in keys]
        return rows.groupBy(*keys).agg(
            *(F.max_by(name, "batch_id").alias(name) for name in value_cols)
        )

    return merge


def replace_groups(key: str) -> Merge:
    """Return a merge function that keeps all rows from the latest batch for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        latest_batch_df = rows.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
        return lookup_join(rows, latest_batch_df, [key, "batch_id"], "left_semi")

    return merge


class MergeSink:
    """A merge-on-read table that writes one folder per batch and combines them with ``merge``.

    Writes are atomic and idempotent, and append only the batch's rows without rewriting the table.
    To avoid small files, every run of ``fan_in`` consecutive batches is compacted into one folder,
    as is every run of ``fan_in`` such folders. Compacting longer runs would stall the stream and is
    left to :meth:`compact`. Compacted rows are sorted by ``cluster_by`` to preserve data skipping
    for filters on that column.

    Each compaction deletes the folders superseded by an earlier one, but only those written by this
    instance. If :meth:`read` was called recently, they are retained for ``reader_lease`` first.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Merge = keep_all,
        cluster_by: str | None = None,
        subfolder_by: str | None = None,
        fan_in: int = FAN_IN,
        reader_lease: timedelta = READER_LEASE,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = f"{schema}, batch_id bigint"
        self._merge = merge
        self._cluster_by = cluster_by
        self._subfolder_by = subfolder_by
        self._fan_in = fan_in
        self._lease = reader_lease.total_seconds()
        self._store = FileStore(spark, folder)
        self._lengths = [
            fan_in**level for level in range(int(math.log(_MAX_RUN_LENGTH, fan_in)) + 1)
        ]
        # Runs written by this instance: (first batch ID, length) -> time superseded, or None.
        self._own_runs: dict[tuple[int, int], float | None] = {}

    def add(self, rows: DataFrame, batch_id: int) -> bool:
        """Write the next batch. If it is a replay of the last one, skip it and return False."""
        if (batch_id > 0 and not self._holds(batch_id - 1)) or self._holds(
            batch_id + 1
        ):
            raise RuntimeError(
                f"{self._folder} cannot take batch {batch_id}: "
                "it does not belong to this checkpoint"
            )
        is_new = not self._has_run(batch_id, 1)
        if is_new:
            self._write(
                rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id, 1
            )
        if batch_id > 0 and batch_id % self._fan_in == 0:
            for length in self._lengths[1:3]:
                if batch_id % length == 0:
                    self._compact_run(batch_id - length, length)
            if is_new:
                self._remove_replaced()
        return is_new

    def compact(self) -> None:
        """Compact the long runs. Safe to call from another application while the stream runs."""
        for length in self._lengths[3:]:
            start = sum(size for _, size in self._fewest_runs() if size >= length)
            while self._compact_run(start, length):
                start += length

    def read(self) -> DataFrame:
        """Return a snapshot of the table that stays readable for the reader lease duration."""
        # A reader without write access gets no lease, and fails if it outlasts two compactions.
        with suppress(Py4JJavaError):
            self._store.touch(f"{self._folder}/{_LAST_READ}")
        return self._merge(self._read(self._fewest_runs())).drop("batch_id")

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by the current batch."""
        return self._read([(batch_id, 1)]).drop("batch_id")

    def unmerged(self, before: float = math.inf) -> DataFrame:
        """Return the stored rows without merging, optionally excluding the current batch."""
        return self._read(self._fewest_runs(before)).drop("batch_id")

    def _fewest_runs(self, before: float = math.inf) -> list[tuple[int, int]]:
        """Return the fewest existing runs that cover batch IDs below ``before``, longest first."""
        start, runs = 0, []
        for length in reversed(self._lengths):
            while start + length <= before and self._has_run(start, length):
                runs.append((start, length))
                start += length
        if start < before < math.inf:
            raise RuntimeError(
                f"{self._folder} cannot single out the batches before {before}"
            )
        return runs

    def _compact_run(self, start: int, length: int) -> bool:
        """Compact a run into one folder unless already compacted. Return False if incomplete."""
        child_length = length // self._fan_in
        child_runs = [
            (batch_id, child_length)
            for batch_id in range(start, start + length, child_length)
        ]
        if not self._has_run(*child_runs[-1]):
            return False
        if not self._has_run(start, length):
            merged_df = self._merge(self._read(child_runs))
            if self._cluster_by:
                merged_df = merged_df.sortWithinPartitions(self._cluster_by)
            self._write(merged_df, start, length)
        return True

    def _remove_replaced(self) -> None:
        now = time.time()
        last_read = self._store.modified_at(f"{self._folder}/{_LAST_READ}")
        for (start, length), replaced_at in list(self._own_runs.items()):
            parent_length = length * self._fan_in
            if replaced_at is None:
                if self._has_run(start - start % parent_length, parent_length):
                    self._own_runs[start, length] = now
            elif (
                last_read < replaced_at - self._lease
                or now >= replaced_at + self._lease
            ):
                self._store.retract(self._run_folder(start, length))
                del self._own_runs[start, length]

    def _holds(self, batch_id: int) -> bool:
        return any(
            self._has_run(batch_id - batch_id % length, length)
            for length in self._lengths
        )

    def _has_run(self, start: int, length: int) -> bool:
        return self._store.exists(self._run_folder(start, length))

    def _run_folder(self, start: int, length: int) -> str:
        # The prefixes differ so that Spark refuses to read a compacted table as plain Parquet.
        name = (
            f"batch={start}" if length == 1 else f"batches={start}-{start + length - 1}"
        )
        return f"{self._folder}/{name}"

    def _read(self, runs: Sequence[tuple[int, int]]) -> DataFrame:
        folders = [self._run_folder(*run) for run in runs]
        return self._spark.read.schema(self._schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _write(self, rows: DataFrame, start: int, length: int) -> None:
        partition_col = self._subfolder_by and f"by_{self._subfolder_by}"
        if partition_col:
            rows = rows.withColumn(partition_col, F.col(self._subfolder_by))
        with self._store.publishing(self._run_folder(start, length)) as staging_path:
            write_parquet(rows, staging_path, partition_col)
        self._own_runs[start, length] = None
