"""Queries that replay the stored order topic through a streaming job, with job restarts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.plans.sql_parts import (
    DISTINCT_ORDERS,
    ORDER_ROWS,
    in_windows,
    interval_start,
    utc,
)
from tablekit.sources.embedded import load_directly, memory_database
from tablekit.sources.tables import read_table
from tablekit.storage import new_work_folder
from tablekit.streaming.order_context import (
    LOOK_BACK,
    MESSAGES,
    ORDERS,
    OrdersWithMessages,
)
from tablekit.streaming.orders import (
    OrderBalances,
    OrderCounter,
    OrderLedger,
    OrderQuarantine,
    OrderWindowTotals,
    PartitionTotals,
    UserOrderTotals,
)
from tablekit.streaming.replay import replay


def order_total_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running total of order quantities in a counter row of an in-memory database."""
    with memory_database(spark) as database:
        counters = read_table(spark, data_dir, "order_counters")
        load_directly(counters, database, "counters", key="id")
        job = OrderCounter(
            spark, new_work_folder(spark, "order-counter"), database, "counters"
        )
        return replay(_read_orders(spark, data_dir), job)


ORDER_COUNTERS_SQL = f"""
SELECT id, (num + CASE WHEN id = 3 THEN (SELECT coalesce(sum(quantity), 0) FROM {ORDER_ROWS})
                       ELSE 0 END)::BIGINT AS num
FROM order_counters
"""


def order_total_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exactly-once totals per topic partition despite redeliveries and a mid-run crash."""
    job = PartitionTotals(spark, new_work_folder(spark, "partition-totals"))
    # Unlike arrival order, storage order can split a record's redeliveries across micro-batches.
    storage_order = F.monotonically_increasing_id()
    return replay(
        _read_orders(spark, data_dir), job, order=storage_order, crash_after_batch=1
    )


PARTITION_TOTALS_SQL = f"""
SELECT topic_partition, count(*) AS n_records, count(*) - count(quantity) AS n_rejected,
       coalesce(sum(quantity), 0)::BIGINT AS total, max(msg_offset) + 1 AS next_offset
FROM (SELECT DISTINCT * FROM {ORDER_ROWS})
GROUP BY topic_partition
"""


def order_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the order quantity delta and running total for each 200 ms interval."""
    return replay(
        _read_orders(spark, data_dir),
        OrderLedger(spark, new_work_folder(spark, "order-ledger")),
    )


ORDER_LEDGER_SQL = f"""
SELECT *, sum(delta) OVER (ORDER BY batch_start)::BIGINT AS running_total
FROM (SELECT make_timestamp({interval_start("arrived_at", 200_000)}) AS batch_start,
             count(*) AS n_rows, coalesce(sum(quantity), 0)::BIGINT AS delta
      FROM {ORDER_ROWS}
      GROUP BY batch_start)
"""


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine order messages without a valid quantity, recording the rejection reason."""
    job = OrderQuarantine(spark, new_work_folder(spark, "order-quarantine"))
    return replay(_read_orders(spark, data_dir), job)


ORDER_REJECTS_SQL = f"""
SELECT DISTINCT topic_partition, msg_offset, payload,
       CASE WHEN payload IS NULL THEN 'missing' WHEN trimmed = '' THEN 'blank'
            WHEN regexp_full_match(trimmed, '[+-]?[0-9]+') THEN 'out_of_range'
            ELSE 'not_integer' END AS reason
FROM {ORDER_ROWS}
WHERE quantity IS NULL
"""


def order_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum order quantities over 9-second windows that slide every 3 seconds."""
    job = OrderWindowTotals(spark, new_work_folder(spark, "order-windows"))
    return replay(_read_orders(spark, data_dir), job)


ORDER_WINDOW_TOTALS_SQL = f"""
SELECT window_start, window_end, count(quantity) AS n_orders,
       count(*) - count(quantity) AS n_rejected, coalesce(sum(quantity), 0)::BIGINT AS total
FROM {in_windows(ORDER_ROWS, "arrived_at", 9, 3)}
GROUP BY window_start, window_end
"""


def order_totals_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running order total per user in a persistent table."""
    job = UserOrderTotals(spark, new_work_folder(spark, "user-totals"))
    return replay(_read_orders(spark, data_dir), job)


USER_ORDER_TOTALS_SQL = f"""
SELECT user_id, count(*) AS n_orders, sum(quantity)::BIGINT AS total,
       {utc("max(arrived_at)")} AS last_arrived_at
FROM {ORDER_ROWS}
WHERE user_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY user_id
"""


def stream_order_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's order balance in streaming state, rejecting cancellations that exceed it."""
    return replay(
        _read_orders(spark, data_dir),
        OrderBalances(spark, new_work_folder(spark, "balances")),
    )


ORDER_BALANCES_SQL = f"""
SELECT user_id, state[1] AS balance, state[2] AS peak_balance, n - state[3] AS n_accepted,
       state[3] AS n_refused
FROM (SELECT user_id, count(*) AS n, list_reduce(
          list_prepend([0, 0, 0]::BIGINT[],
                       list([quantity::BIGINT] ORDER BY arrived_at, topic_partition, msg_offset)),
          lambda s, q: CASE WHEN s[1] + q[1] < 0 THEN [s[1], s[2], s[3] + 1]
                            ELSE [s[1] + q[1], greatest(s[2], s[1] + q[1]), s[3]] END) AS state
      FROM {DISTINCT_ORDERS}
      WHERE user_id IS NOT NULL
      GROUP BY user_id)
"""


def stream_orders_join_messages(
    spark: SparkSession, data_dir: str, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Join the order stream to messages from the same user within the ``look_back`` interval."""
    job = OrdersWithMessages(spark, new_work_folder(spark, "order-messages"), look_back)
    messages = read_table(spark, data_dir, "word_messages")
    return replay({ORDERS: _read_orders(spark, data_dir), MESSAGES: messages}, job)


ORDERS_WITH_MESSAGES_SQL = f"""
SELECT o.topic_partition, o.msg_offset, o.user_id, quantity, count(m.user_id) AS n_messages,
       max([epoch_us(m.arrived_at), m.topic_partition])[2]::INTEGER AS last_partition,
       max([epoch_us(m.arrived_at), m.topic_partition, m.msg_offset])[3] AS last_offset
FROM {DISTINCT_ORDERS} AS o
LEFT JOIN (SELECT DISTINCT * FROM word_messages) AS m
ON m.user_id = o.user_id AND epoch_us(o.arrived_at) - epoch_us(m.arrived_at) BETWEEN 0 AND 600000000
GROUP BY ALL
"""


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_messages")
