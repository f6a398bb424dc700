"""Activity reports that combine topics, tags and logins with registered users."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.aggregates import mean_or_nan, sum_or_zero
from tablekit.functions.evaluation import pushdown_barrier
from tablekit.functions.offsets import offset_bit, offset_block
from tablekit.functions.quantities import quantity
from tablekit.operators.joins import find_hot_keys, salted_join
from tablekit.operators.ordering import top_n_rows
from tablekit.operators.sets import labelled_union
from tablekit.sources.topics import RECORD_ID
from tablekit.storage import checkpoint_reliably


def order_totals_by_buyer(order_records: DataFrame) -> DataFrame:
    """Return ``n_orders`` and ``total`` per buyer, deduplicating redelivered records.

    Reports join this aggregate instead of the raw orders to avoid skew from high-volume buyers.
    """
    with_user_id = order_records.filter(F.isnotnull("user_id"))
    quantity_col = pushdown_barrier(quantity(F.col("payload"))).alias("quantity")
    return (
        with_user_id.select(*RECORD_ID, "user_id", quantity_col)
        .filter(F.isnotnull("quantity"))
        .distinct()
        .groupBy("user_id")
        .agg(F.count("*").alias("n_orders"), F.sum("quantity").alias("total"))
    )


def order_totals_by_age(order_records: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate registered users' orders by age; null ages form their own group."""
    user_ages = users.select(F.col("id").alias("user_id"), "age")
    return (
        order_totals_by_buyer(order_records)
        .join(user_ages, "user_id")
        .groupBy("age")
        .agg(
            F.count("*").alias("n_buyers"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("total").alias("total"),
        )
    )


def leading_buyers(order_records: DataFrame, users: DataFrame, limit: int) -> DataFrame:
    """Rank the top ``limit`` buyers by total quantity; unregistered buyers have a null name."""
    top_buyers = checkpoint_reliably(
        top_n_rows(order_totals_by_buyer(order_records), limit, "total", then="user_id")
    )
    # Broadcast to avoid shuffling the users table; both broadcasts have at most ``limit`` rows.
    buyer_names = users.select(F.col("id").alias("user_id"), "name").join(
        F.broadcast(top_buyers.limit(limit)), "user_id", "left_semi"
    )
    with_names = top_buyers.join(F.broadcast(buyer_names), "user_id", "left")
    return with_names.select("row_no", "user_id", "name", "n_orders", "total")


def user_stats_by_tag(tags: DataFrame, users: DataFrame) -> DataFrame:
    """Return the count and mean age of distinct registered users for each tag."""
    user_tags = tags.select("user_id", "tag").filter(
        "user_id IS NOT NULL AND tag IS NOT NULL"
    )
    user_ages = users.select(F.col("id").alias("user_id"), "age")
    hot_keys = find_hot_keys(user_tags, ["user_id"])
    return (
        salted_join(user_tags.distinct(), user_ages, ["user_id"], splits=hot_keys)
        .groupBy("tag")
        .agg(F.count("*").alias("n_users"), mean_or_nan("age").alias("avg_age"))
    )


def activity_by_user(
    users: DataFrame,
    word_records: DataFrame,
    order_records: DataFrame,
    logins: DataFrame,
) -> DataFrame:
    """Count distinct messages, orders and logins per user.

    Inactive and unregistered users are included. The sources are unioned and aggregated together
    to avoid outer joins.
    """
    record_cols = ("user_id", *RECORD_ID, F.col("arrived_at").alias("at"))
    sources = {
        "n_word_messages": word_records.select(*record_cols),
        "n_order_messages": order_records.select(*record_cols),
        "n_logins": logins.select(
            "user_id", "login_id", F.col("logged_at").alias("at")
        ),
    }
    unioned = users.select(
        F.col("id").alias("user_id"), F.lit(True).alias("registered")
    )
    for name, events in sources.items():
        deduplicated = events.filter(F.isnotnull("user_id")).distinct()
        flagged = deduplicated.select("user_id", "at", F.lit(True).alias(name))
        unioned = unioned.unionByName(flagged, allowMissingColumns=True)
    return unioned.groupBy("user_id").agg(
        (F.count("registered") > 0).alias("registered"),
        *(F.count(name).alias(name) for name in sources),
        F.max("at").alias("last_seen"),
    )


def profile_partitions(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each topic partition: share of the topic's rows, redeliveries and missing offsets.

    Distinct offsets are counted with bitmasks, shuffling one row per 64 offsets, not per record.
    """
    offset = F.col("msg_offset")
    block_stats = (
        labelled_union(topics, "topic")
        .groupBy("topic", "topic_partition", offset_block(offset))
        .agg(
            F.count("*").alias("n_rows"),
            F.bit_count(F.bit_or(offset_bit(offset))).alias("n_records"),
            F.min(offset).alias("min_offset"),
            F.max(offset).alias("max_offset"),
            sum_or_zero(F.octet_length("payload")).alias("payload_bytes"),
        )
    )
    n_expected = F.max("max_offset") - F.min("min_offset") + 1
    partition_stats = block_stats.groupBy("topic", "topic_partition").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_records").alias("n_records"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
        (n_expected - F.sum("n_records")).alias("n_missing"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )
    n_topic_rows = F.sum("n_rows").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("share", F.col("n_rows") / n_topic_rows)
