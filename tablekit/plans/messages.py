"""Batch queries over the stored records of the word and order topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.jobs.activity import (
    leading_buyers,
    order_totals_by_age,
    profile_partitions,
)
from tablekit.jobs.words import file_lines, merge_word_counts, most_frequent_allowed
from tablekit.operators.keyed import count_by_key
from tablekit.operators.layout import shard_number
from tablekit.operators.ordering import with_row_number
from tablekit.operators.sets import labelled_union
from tablekit.operators.words import count_words, score_texts
from tablekit.plans.sql_parts import (
    FILE_WORDS,
    MESSAGE_WORDS,
    ORDER_ROWS,
    SCORED_RECORDS,
    utc,
)
from tablekit.sources.tables import read_table
from tablekit.sources.topics import RECORD_ID
from tablekit.storage import materialize_table, new_work_folder

_BOTH_TOPICS = """(
    SELECT 'words' AS topic, * FROM word_messages
    UNION ALL BY NAME
    SELECT 'orders' AS topic, * FROM order_messages)"""
_ORDERS = f"(SELECT DISTINCT * FROM {ORDER_ROWS} WHERE quantity IS NOT NULL)"


def messages_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per user, including redeliveries."""
    return count_by_key(read_table(spark, data_dir, "word_messages"), "user_id")


MESSAGES_PER_USER_SQL = (
    "SELECT user_id, count(*) AS n FROM word_messages GROUP BY user_id"
)


def words_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words in the messages by descending frequency."""
    counts = count_words(read_table(spark, data_dir, "word_messages"), "payload")
    return with_row_number(counts, [F.desc("n"), "word"])


WORDS_RANKED_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS row_no, word, count(*) AS n
FROM {MESSAGE_WORDS}
GROUP BY word
ORDER BY row_no
"""


def message_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message by summing the rule weights of its words."""
    messages = read_table(spark, data_dir, "word_messages").select(
        *RECORD_ID, "payload"
    )
    # Deduplicate redeliveries after scoring so that only numeric columns are shuffled.
    return score_texts(
        messages, "payload", read_table(spark, data_dir, "word_rules")
    ).distinct()


MESSAGE_RULE_SCORES_SQL = f"SELECT * FROM {SCORED_RECORDS}"


def word_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the file word counts to a table, then merge in the message word counts."""
    table_path = new_work_folder(spark, "word-counts")
    lines = file_lines(read_table(spark, data_dir, "text_files"))
    merge_word_counts(count_words(lines, "line"), table_path, delivery_id="files")
    messages = read_table(spark, data_dir, "word_messages")
    return merge_word_counts(
        count_words(messages, "payload"), table_path, delivery_id="messages"
    )


WORD_COUNTS_MERGE_SQL = f"""
SELECT word, coalesce(stored, 0) AS n_before, coalesce(stored, 0) + coalesce(added, 0) AS n,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN added IS NULL THEN 'kept'
            ELSE 'updated' END AS outcome
FROM (SELECT word, count(*) AS stored FROM {FILE_WORDS} GROUP BY word)
FULL JOIN (SELECT word, count(*) AS added FROM {MESSAGE_WORDS} GROUP BY word) USING (word)
"""


def top_allowed_words(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the most frequent words across files and messages, excluding denylisted words."""
    lines = file_lines(read_table(spark, data_dir, "text_files")).select("line")
    payloads = read_table(spark, data_dir, "word_messages").select("payload")
    texts = lines.union(payloads).toDF("text")
    return most_frequent_allowed(
        texts, read_table(spark, data_dir, "deny_words"), limit
    )


TOP_ALLOWED_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INTEGER AS row_no, word, count(*) AS n
FROM (SELECT word FROM {FILE_WORDS} UNION ALL SELECT word FROM {MESSAGE_WORDS})
ANTI JOIN (SELECT word FROM deny_words WHERE removed_at IS NULL) USING (word)
WHERE word <> ''
GROUP BY word
QUALIFY row_no <= 100
"""


def topics_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records from both topics, preserving duplicates."""
    return labelled_union(_read_topics(spark, data_dir), "topic")


TOPICS_UNION_SQL = f"""
SELECT topic, topic_partition, msg_offset, user_id, payload, {utc("ts")} AS ts,
       {utc("arrived_at")} AS arrived_at
FROM {_BOTH_TOPICS}
"""


def topic_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each partition of both topics for skew, redeliveries and offset gaps."""
    return profile_partitions(_read_topics(spark, data_dir))


TOPIC_PARTITION_PROFILE_SQL = f"""
SELECT topic, topic_partition, count(*) AS n_rows, count(DISTINCT msg_offset) AS n_records,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS n_missing,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM {_BOTH_TOPICS}
GROUP BY topic, topic_partition
"""


def orders_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to registered users and sum the quantities by age."""
    orders = read_table(spark, data_dir, "order_messages")
    return order_totals_by_age(orders, read_table(spark, data_dir, "app_users"))


ORDERS_BY_AGE_SQL = f"""
SELECT age, count(DISTINCT id) AS n_buyers, count(*) AS n_orders, sum(quantity)::BIGINT AS total
FROM {_ORDERS} JOIN app_users ON id = user_id
GROUP BY age
"""


def top_buyers(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the top users by total order quantity, with their names."""
    orders = read_table(spark, data_dir, "order_messages")
    return leading_buyers(orders, read_table(spark, data_dir, "app_users"), limit)


TOP_BUYERS_SQL = f"""
SELECT row_number() OVER (ORDER BY sum(quantity) DESC, user_id)::INTEGER AS row_no, user_id, name,
       count(*) AS n_orders, sum(quantity)::BIGINT AS total
FROM {_ORDERS} LEFT JOIN app_users ON id = user_id
WHERE user_id IS NOT NULL
GROUP BY user_id, name
QUALIFY row_no <= 100
"""


def orders_rebalanced(
    spark: SparkSession, data_dir: str, num_shards: int = 3
) -> DataFrame:
    """Distribute orders evenly across shards, write them partitioned by shard and read them back."""
    orders = read_table(spark, data_dir, "order_messages")
    sharded = orders.select(
        *RECORD_ID, "payload", shard_number(num_shards).alias("shard")
    )
    return materialize_table(
        sharded, new_work_folder(spark, "order-shards"), subfolder_by="shard"
    )


def _read_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "words": read_table(spark, data_dir, "word_messages"),
        "orders": read_table(spark, data_dir, "order_messages"),
    }
