"""Interval join of two streaming topics, enriching each order with its user's recent messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.times import shift_time
from tablekit.operators.as_of import as_of_join
from tablekit.operators.joins import lookup_join
from tablekit.sources.topics import RECORD_ID
from tablekit.storage import scratch_folder, materialize_table
from tablekit.streaming.job import StreamJob
from tablekit.streaming.orders import with_quantity
from tablekit.streaming.redeliveries import SeenRecords
from tablekit.streaming.sinks import sum_by_key

ORDERS, MESSAGES = "orders", "messages"
LOOK_BACK = timedelta(minutes=10)

_ORDER_COLUMNS = (*RECORD_ID, "user_id", "quantity")
_ORDER_SCHEMA = "topic_partition int, msg_offset bigint, user_id bigint, quantity int"


class OrdersWithMessages(StreamJob):
    """Enriches each order with its user's message count and latest message within ``look_back``.

    Reads ``NamedTopics`` called ``orders`` and ``messages``. Either may lag by any amount: each
    batch joins its orders to all messages so far, and its messages to earlier orders.
    A stream-stream join would pair every order of a high-volume user with every message. Here the
    count is the difference of two running counts, so cost scales with records rather than pairs.
    """

    rule_settings = ("look_back",)

    def __init__(
        self, spark: SparkSession, folder: str, look_back: timedelta = LOOK_BACK
    ):
        if look_back < timedelta(0):
            raise ValueError("the look-back must not be negative")
        super().__init__(spark, folder)
        self.look_back = look_back
        self._seen = {
            name: SeenRecords(self, f"seen-{name}") for name in (ORDERS, MESSAGES)
        }
        records_schema = f"{_ORDER_SCHEMA}, arrived_at timestamp, topic string"
        self._records = self.merge_sink(
            "records", records_schema, cluster_by="arrived_at"
        )
        last_message_field = (
            "last struct<arrived_at timestamp, topic_partition int, msg_offset bigint>"
        )
        joined_schema = f"{_ORDER_SCHEMA}, n_messages bigint, {last_message_field}"
        self._joined = self.merge_sink(
            "joined", joined_schema, sum_by_key(_ORDER_COLUMNS, highest=["last"])
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        parsed = with_quantity(records, *RECORD_ID, "user_id", "arrived_at", "topic")
        required_value = F.when(F.col("topic") == ORDERS, F.col("quantity")).otherwise(
            F.col("user_id")
        )
        return parsed.filter(required_value.isNotNull())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark, "order-batch") as temp_dir:
            # Materialize once: every scan of the batch reads and parses both topics, even if filtered.
            parsed = materialize_table(
                batch_df, f"{temp_dir}/parsed", subfolder_by="topic"
            )
            orders, messages = (
                deduplicator.first_deliveries(_filter_by_topic(name, parsed), batch_id)
                for name, deduplicator in self._seen.items()
            )
            self._records.add(orders.unionByName(messages), batch_id)
            new_records, history = self._records.batch(
                batch_id
            ), self._records.unmerged(before=batch_id)
            if batch_id > 0:
                candidates = self._near(history, new_records)
                history = materialize_table(
                    candidates, f"{temp_dir}/near", subfolder_by="topic"
                )
            self._joined.add(self._additions(new_records, history), batch_id)

    def result(self) -> DataFrame:
        """Return each order with ``n_messages`` and its latest message's partition and offset."""
        return self._joined.read().select(
            *_ORDER_COLUMNS,
            "n_messages",
            F.col("last.topic_partition").alias("last_partition"),
            F.col("last.msg_offset").alias("last_offset"),
        )

    def _near(self, history: DataFrame, new_records: DataFrame) -> DataFrame:
        """Filter ``history`` to the batch's users and arrival range, padded by ``look_back``."""
        min_arrival, max_arrival = _arrival_span(new_records)
        period = shift_time(min_arrival, -self.look_back), shift_time(
            max_arrival, self.look_back
        )
        candidates = history.filter(F.col("arrived_at").between(*period))
        return lookup_join(
            candidates,
            new_records.select("user_id").distinct(),
            ["user_id"],
            "left_semi",
        )

    def _additions(self, new_records: DataFrame, history: DataFrame) -> DataFrame:
        """Join new orders to all messages, and earlier orders to new messages."""
        # Both joins run as one, with ``is_new`` in the join key to keep them separate.
        new_orders = _filter_by_topic(ORDERS, new_records).withColumn(
            "is_new", F.lit(True)
        )
        old_orders = _filter_by_topic(ORDERS, history).withColumn(
            "is_new", F.lit(False)
        )
        _, last_old_order_at = _arrival_span(old_orders)
        may_match_old_order = F.col("arrived_at") <= last_old_order_at
        is_new_flags = F.when(may_match_old_order, F.lit([True, False])).otherwise(
            F.lit([True])
        )
        new_messages = _filter_by_topic(MESSAGES, new_records).withColumn(
            "is_new", F.explode(is_new_flags)
        )
        old_messages = _filter_by_topic(MESSAGES, history).withColumn(
            "is_new", F.lit(True)
        )
        joined = self._relate(
            new_orders.union(old_orders), new_messages.union(old_messages)
        )
        return joined.filter("is_new OR n_messages > 0").drop("is_new")

    def _relate(self, orders: DataFrame, messages: DataFrame) -> DataFrame:
        join_key = F.when(F.isnotnull("user_id"), F.struct("user_id", "is_new")).alias(
            "key"
        )
        exclusive_start = shift_time(
            F.col("arrived_at"), -self.look_back - timedelta(microseconds=1)
        )
        probe_time = F.when(F.col("sign") > 0, F.col("arrived_at")).otherwise(
            exclusive_start
        )
        probes = orders.withColumn("sign", F.explode(F.lit([1, -1]))).select(
            *_ORDER_COLUMNS, "is_new", "sign", join_key, probe_time.alias("arrived_at")
        )
        keyed_messages = messages.select(join_key, "arrived_at", *RECORD_ID)
        n_messages = F.sum(F.col("sign") * F.col("n_events"))
        last_message = F.when(n_messages > 0, F.max("latest"))
        return (
            as_of_join(probes, keyed_messages, "key", "arrived_at")
            .groupBy(*_ORDER_COLUMNS, "is_new")
            .agg(n_messages.alias("n_messages"), last_message.alias("last"))
        )


def _filter_by_topic(topic: str, records: DataFrame) -> DataFrame:
    return records.filter(F.col("topic") == topic)


def _arrival_span(records: DataFrame) -> tuple[Column, Column]:
    """Return the min and max arrival times as literal columns, both null if there are none."""
    arrival_micros = F.unix_micros("arrived_at")
    bounds = records.agg(F.min(arrival_micros), F.max(arrival_micros)).collect()[0]
    min_arrival, max_arrival = (
        F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds
    )
    return min_arrival, max_arrival
