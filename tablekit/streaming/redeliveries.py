"""Offset-based deduplication of redelivered topic records, with no limit on lateness."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.offsets import offset_bit, offset_block
from tablekit.operators.joins import lookup_join
from tablekit.storage import FileStore, write_parquet
from tablekit.streaming.job import StreamJob
from tablekit.streaming.sinks import sum_by_key

# Batches of up to this many rows are deduplicated in a single task, which avoids two joins.
ONE_TASK_ROWS = 20_000

_BLOCK_KEY = ("topic_partition", "block")
_SCHEMA = "topic_partition int, block bigint, bits bigint, last_offset bigint, last_arrived_at timestamp"


class SeenRecords:
    """Tracks a job's processed offsets as one bitmap per block, with optional ``sums`` per block.

    A watermark would miss late redeliveries, and ``dropDuplicates`` without one keeps a state row
    per record and shuffles all duplicates of a record to a single task.

    Batches must have ``topic_partition``, ``msg_offset`` and ``arrived_at``. Each of ``sums`` is an
    integer aggregate over the deduplicated records, stored in the same write as the bitmaps.
    """

    def __init__(self, job: StreamJob, name: str = "seen", **sums: Column):
        schema = ", ".join([_SCHEMA, *(f"{column} bigint" for column in sums)])
        # No bit is stored twice, so summing a block's bitmaps is equivalent to a bitwise OR.
        merge = sum_by_key(_BLOCK_KEY, highest=["last_offset", "last_arrived_at"])
        self._blocks = job.merge_sink(name, schema, merge, cluster_by="block")
        self._block = offset_block(F.col("msg_offset"))
        self._bit = offset_bit(F.col("msg_offset"))
        self._aggregates = [
            F.bit_or(self._bit).alias("bits"),
            F.max("msg_offset").alias("last_offset"),
            F.max("arrived_at").alias("last_arrived_at"),
        ]
        self._sums = [agg_expr.alias(column) for column, agg_expr in sums.items()]
        self._store = FileStore(job.spark, job.folder)
        # Use a unique path so that intermediate tables left by another run are never reused.
        self._working_folder = f"{job.folder}/{name}-working/{uuid.uuid4().hex}"

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Mark the batch's offsets as seen and return its distinct, previously unseen records.

        Replaying a batch returns the same result. Regardless of its age, a redelivered record is
        compared only with the stored rows of its block. The result is valid until the next batch.
        """
        for table in ("delivered", "repeated"):
            self._store.retract(self._working_table(table, batch_id - 1))
        records = batch_df.withColumn("block", self._block)
        history_df = self._blocks.unmerged(before=batch_id)
        blocks = records.select("block").take(ONE_TASK_ROWS + 1)
        if len(blocks) <= ONE_TASK_ROWS:
            new_df = self._unseen_in_one_task(
                records, history_df, {block for (block,) in blocks}
            )
            block_updates_df = self._by_block(new_df, *self._sums)
        elif batch_id == 0:
            new_df = records.distinct()
            block_updates_df = self._by_block(new_df, *self._sums)
        else:
            new_df, block_updates_df = self._unseen_by_join(
                records, history_df, batch_id
            )
        self._blocks.add(block_updates_df, batch_id)
        return new_df.drop("block")

    def blocks(self) -> DataFrame:
        """Return ``last_offset`` and the sums for each ``topic_partition`` and offset block."""
        return self._blocks.read()

    def _by_block(self, records: DataFrame, *extra_aggs: Column) -> DataFrame:
        return records.groupBy(*_BLOCK_KEY).agg(*self._aggregates, *extra_aggs)

    def _unseen_in_one_task(
        self, records: DataFrame, history_df: DataFrame, blocks: set[int]
    ) -> DataFrame:
        block_literals = ", ".join(f"{block}L" for block in blocks) or "NULL"
        seen_df = history_df.filter(f"block IN ({block_literals})").select(
            *_BLOCK_KEY, "bits"
        )
        union_df = (
            records.unionByName(seen_df, allowMissingColumns=True)
            .repartition(1)
            .distinct()
        )
        seen_bit = (
            F.bit_or("bits").over(Window.partitionBy(*_BLOCK_KEY)).bitwiseAND(self._bit)
        )
        flagged_df = union_df.withColumn("bits", seen_bit)
        return flagged_df.filter(
            "msg_offset IS NOT NULL AND coalesce(bits, 0) = 0"
        ).drop("bits")

    def _unseen_by_join(
        self, records: DataFrame, history_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the previously unseen records and the block updates to store for them.

        The batch is aggregated to one row per block in a single pass, and only those rows are
        joined with the history.
        """
        summary_df = self._by_block(
            records, F.min("arrived_at").alias("first_arrived_at")
        )
        summary_df = summary_df.withColumnRenamed("bits", "delivered")
        delivered_df = self._stored(summary_df, "delivered", batch_id)
        # Redeliveries keep their arrival time, so the scan can skip history older than the batch.
        (min_ts,) = delivered_df.agg(
            F.unix_micros(F.min("first_arrived_at"))
        ).collect()[0]
        recent_df = history_df.filter(
            F.col("last_arrived_at") >= F.timestamp_micros(F.lit(min_ts))
        )
        has_overlap = F.col("bits").bitwiseAND(F.col("delivered")) != 0
        bitmaps_df = delivered_df.select(*_BLOCK_KEY, "delivered")
        overlap_df = lookup_join(
            recent_df, bitmaps_df, _BLOCK_KEY, "left_semi", where=has_overlap
        )
        seen_df = self._stored(
            overlap_df.select(*_BLOCK_KEY, "bits"), "repeated", batch_id
        )
        is_seen = self._bit.bitwiseAND(F.col("bits")) != 0
        new_df = lookup_join(
            records, seen_df, _BLOCK_KEY, "left_anti", where=is_seen
        ).distinct()
        if self._sums:
            # Unlike the bitmaps, the sums must be computed from the deduplicated records.
            return new_df, self._by_block(new_df, *self._sums)
        return new_df, _unseen_bits(delivered_df, seen_df)

    def _stored(self, df: DataFrame, table: str, batch_id: int) -> DataFrame:
        """Materialize ``df`` once for this batch and its replays; the next batch deletes it."""
        folder = self._working_table(table, batch_id)
        if not self._store.exists(folder):
            with self._store.publishing(folder) as staging_path:
                write_parquet(df, staging_path)
        return df.sparkSession.read.schema(df.schema).parquet(folder)

    def _working_table(self, table: str, batch_id: int) -> str:
        return f"{self._working_folder}/{table}-{batch_id}"


def _unseen_bits(delivered_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the delivered blocks that contain new offsets, with already seen bits cleared."""
    unseen_mask = F.bitwise_not(F.coalesce(F.bit_or("bits"), F.lit(0)))
    return (
        delivered_df.unionByName(seen_df, allowMissingColumns=True)
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.bit_or("delivered").bitwiseAND(unseen_mask).alias("bits"),
            F.max("last_offset").alias("last_offset"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )
        .filter("bits IS DISTINCT FROM 0")
    )
