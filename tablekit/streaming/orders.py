"""Streaming aggregations over a topic of order quantities. Invalid payloads never fail a job."""

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.aggregates import sum_or_zero
from tablekit.functions.quantities import quantity, reject_reason
from tablekit.functions.times import SlidingWindows, floor_time
from tablekit.operators.ordering import with_running_total
from tablekit.operators.windows import WINDOW_BOUNDS, assign_windows
from tablekit.sources.database import (
    Database,
    Transaction,
    checked_table_name,
    read_directly,
    transaction,
)
from tablekit.sources.topics import RECORD_ID
from tablekit.streaming.custom_state import OrderedState
from tablekit.streaming.job import ARRIVAL_WINDOWS, StateJob, StreamJob
from tablekit.streaming.redeliveries import SeenRecords
from tablekit.streaming.sinks import sum_by_key

ORDER_INTERVAL = timedelta(milliseconds=200)
ORDER_COUNTER_ID = 3


def with_quantity(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the ``quantity`` parsed from the payload (null if invalid)."""
    return records.select(*columns, quantity(F.col("payload")).alias("quantity"))


class OrderCounter(StreamJob):
    """Adds each batch's total quantity to ``num`` in row ``counter_id`` of a database table.

    Writes are idempotent: the batch ID is recorded in ``<table>_progress`` in the same transaction,
    so a replayed batch is a no-op. A failed write stops the job; the batch is retried on restart.
    """

    interval = ORDER_INTERVAL
    rule_settings = ("table", "counter_id")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: Database,
        table: str,
        counter_id: int = ORDER_COUNTER_ID,
    ):
        super().__init__(spark, folder)
        self._database = database
        self.table = checked_table_name(table)
        self._progress = f"{table}_progress"
        self.counter_id = counter_id
        self._job = hashlib.sha256(self.folder.encode()).hexdigest()
        with transaction(spark, database) as txn:
            if not txn.has_table(self._progress):
                txn.execute(
                    f"CREATE TABLE {self._progress} "
                    "(job CHAR(64) NOT NULL PRIMARY KEY, last_batch BIGINT NOT NULL)"
                )

    def prepare(self, records: DataFrame) -> DataFrame:
        return with_quantity(records)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        (batch_total,) = batch_df.agg(sum_or_zero("quantity")).collect()[0]
        with transaction(self.spark, self._database) as txn:
            if self._claim(txn, batch_id):
                num_col = txn.quote("num")
                id_col = txn.quote("id")
                update_sql = f"UPDATE {self.table} SET {num_col} = {num_col} + ? WHERE {id_col} = ?"
                txn.execute(update_sql, batch_total, self.counter_id)

    def result(self) -> DataFrame:
        """Return the counter table."""
        return read_directly(self.spark, self._database, self.table)

    def _claim(self, txn: Transaction, batch_id: int) -> bool:
        """Record ``batch_id`` as this job's last batch. Return False if already recorded."""
        update_sql = f"UPDATE {self._progress} SET last_batch = ? WHERE job = ? AND last_batch = ?"
        if txn.execute(update_sql, batch_id, self._job, batch_id - 1):
            return True
        select_sql = f"SELECT last_batch FROM {self._progress} WHERE job = ?"
        progress_row = txn.first_row(select_sql, self._job)
        if progress_row == [batch_id]:
            return False
        if progress_row is None and batch_id == 0:
            txn.execute(f"INSERT INTO {self._progress} VALUES (?, 0)", self._job)
            return True
        raise RuntimeError(
            f"{self._progress} does not belong to the checkpoint in {self.folder}"
        )


class OrderLedger(StreamJob):
    """Tracks the row count, total quantity and running total per arrival-time interval.

    The running total is computed on read, since a late row changes all subsequent totals.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: timedelta = ORDER_INTERVAL
    ):
        super().__init__(spark, folder)
        self.interval = interval
        self.windows = SlidingWindows(length=interval, slide=interval)
        schema = "batch_start timestamp, n_rows bigint, delta bigint"
        self._ledger = self.merge_sink("ledger", schema, sum_by_key(["batch_start"]))

    def prepare(self, records: DataFrame) -> DataFrame:
        return with_quantity(records, "arrived_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_start = floor_time(F.col("arrived_at"), self.interval).alias(
            "batch_start"
        )
        deltas_df = batch_df.groupBy(batch_start).agg(
            F.count("*").alias("n_rows"), sum_or_zero("quantity").alias("delta")
        )
        self._ledger.add(deltas_df, batch_id)

    def result(self) -> DataFrame:
        return with_running_total(
            self._ledger.read(), ["batch_start"], "delta", "running_total"
        )


class PartitionTotals(StreamJob):
    """Tracks totals and the next offset per topic partition, deduplicating redelivered records."""

    interval = ORDER_INTERVAL

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = SeenRecords(
            self,
            n_records=F.count("*"),
            n_rejected=F.count_if(F.isnull("quantity")),
            total=sum_or_zero("quantity"),
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return with_quantity(records, *RECORD_ID, "arrived_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.first_deliveries(batch_df, batch_id)

    def result(self) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("n_records", "n_rejected", "total")
        )
        next_offset = (F.max("last_offset") + 1).alias("next_offset")
        return self._seen.blocks().groupBy("topic_partition").agg(*sums, next_offset)

    def settings(self) -> dict[str, str]:
        # For batches this small, AQE replanning and codegen take longer than execution.
        return super().settings() | {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.codegen.wholeStage": "false",
        }


class OrderQuarantine(StreamJob):
    """Quarantines each record without a valid quantity once, with its rejection ``reason``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = SeenRecords(self)
        schema = "topic_partition int, msg_offset bigint, payload string, reason string"
        self._quarantine = self.merge_sink("quarantine", schema)

    def prepare(self, records: DataFrame) -> DataFrame:
        reason = reject_reason(F.col("payload")).alias("reason")
        flagged_df = records.select(*RECORD_ID, "arrived_at", "payload", reason)
        return flagged_df.filter(F.isnotnull("reason"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = self._seen.first_deliveries(batch_df, batch_id)
        self._quarantine.add(rejected_df.drop("arrived_at"), batch_id)

    def result(self) -> DataFrame:
        return self._quarantine.read()


class OrderWindowTotals(StateJob):
    """Tracks the order count, rejected count and total quantity per sliding arrival-time window."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindows = ARRIVAL_WINDOWS,
    ):
        schema = (
            "window_start timestamp, window_end timestamp, n_orders bigint, n_rejected bigint, "
            "total bigint"
        )
        super().__init__(spark, folder, schema, keys=WINDOW_BOUNDS)
        self.windows = windows

    def prepare(self, records: DataFrame) -> DataFrame:
        orders_df = assign_windows(
            with_quantity(records, "arrived_at"), "arrived_at", self.windows
        )
        return orders_df.groupBy(*WINDOW_BOUNDS).agg(
            F.count("quantity").alias("n_orders"),
            F.count_if(F.isnull("quantity")).alias("n_rejected"),
            sum_or_zero("quantity").alias("total"),
        )


class UserOrderTotals(StateJob):
    """Tracks the order count, total quantity and latest arrival time per non-null ``user_id``."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "user_id bigint, n_orders bigint, total bigint, last_arrived_at timestamp"
        )
        super().__init__(spark, folder, schema, keys=["user_id"])

    def prepare(self, records: DataFrame) -> DataFrame:
        orders_df = with_quantity(records, "user_id", "arrived_at")
        return (
            orders_df.dropna(subset=["user_id", "quantity"])
            .groupBy("user_id")
            .agg(
                F.count("*").alias("n_orders"),
                F.sum("quantity").alias("total"),
                F.max("arrived_at").alias("last_arrived_at"),
            )
        )


class OrderBalances(OrderedState):
    """Tracks each user's open order balance, rejecting cancellations that would make it negative."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "balance bigint, peak_balance bigint, n_accepted bigint, n_refused bigint"
        )
        super().__init__(
            spark, folder, _user_quantities, _update_balance, schema, key_type="bigint"
        )

    def result(self) -> DataFrame:
        return super().result().withColumnRenamed("key", "user_id")


def _user_quantities(records: DataFrame) -> DataFrame:
    keyed_df = records.withColumns(
        {"key": F.col("user_id"), "value": quantity(F.col("payload"))}
    )
    return keyed_df.dropna(subset=["key", "value"])


def _update_balance(state: tuple | None, quantities: list[int]) -> tuple:
    balance, peak_balance, n_accepted, n_refused = state or (0, 0, 0, 0)
    for delta in quantities:
        if balance + delta < 0:
            n_refused += 1
        else:
            balance += delta
            peak_balance = max(peak_balance, balance)
            n_accepted = n_accepted + 1
    return balance, peak_balance, n_accepted, n_refused
