"""The service's tables, each stored as ``<name>.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from tablekit.sources.topics import RECORD_SCHEMA

SCHEMAS = {
    "word_messages": RECORD_SCHEMA,
    "order_messages": RECORD_SCHEMA,
    "text_files": "file_id bigint, file_name string, content string",
    "user_json_lines": "line_id bigint, line string",
    "app_users": "id bigint, name string, age int",
    "user_tags": "user_id bigint, tag string",
    "user_scores": "score_id bigint, user_id bigint, score int, scored_on date",
    "logins": "login_id bigint, user_id bigint, ip string, logged_at timestamp",
    "order_counters": "id bigint, num bigint",
    "word_rules": "word string, weight int",
    "deny_words": "entry_id bigint, word string, added_at timestamp, removed_at timestamp",
    "ip_ranges": "range_id bigint, first_ip string, last_ip string, zone_name string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
