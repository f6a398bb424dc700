"""Queries over user tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import null_to_string
from tablekit.jobs.activity import user_stats_by_tag
from tablekit.operators.joins import many_to_many_join, lookup_join
from tablekit.operators.keyed import (
    cogroup_lists,
    concat_by_key,
    list_by_key,
    list_pages_by_key,
)
from tablekit.operators.ordering import with_row_number
from tablekit.operators.sets import distinct_rows
from tablekit.plans.sql_parts import MEAN_AGE
from tablekit.sources.tables import read_table


def tags_suffixed(spark: SparkSession, data_dir: str, suffix: str = "--") -> DataFrame:
    """Append a suffix to each user's tags."""
    suffixed = F.concat(null_to_string(F.col("tag")), F.lit(suffix))
    return read_table(spark, data_dir, "user_tags").withColumn("tag", suffixed)


TAGS_SUFFIXED_SQL = (
    "SELECT user_id, coalesce(tag, 'null') || '--' AS tag FROM user_tags"
)


def distinct_user_tags(
    spark: SparkSession, data_dir: str, pieces: int | None = None
) -> DataFrame:
    """Deduplicate (user, tag) pairs; ``pieces`` sets the number of output partitions."""
    return distinct_rows(read_table(spark, data_dir, "user_tags"), pieces)


DISTINCT_USER_TAGS_SQL = "SELECT DISTINCT user_id, tag FROM user_tags"


def tags_sorted_by_user(
    spark: SparkSession, data_dir: str, ascending: bool = True
) -> DataFrame:
    """Sort by user (ascending or descending), then by tag, and add row numbers."""
    user_order = F.asc("user_id") if ascending else F.desc("user_id")
    return with_row_number(
        read_table(spark, data_dir, "user_tags"), [user_order, "tag"]
    )


TAGS_SORTED_BY_USER_SQL = """
SELECT row_number() OVER (ORDER BY user_id NULLS FIRST, tag NULLS FIRST) AS row_no, user_id, tag
FROM user_tags
ORDER BY row_no
"""


def tags_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's tags into a sorted array."""
    return list_by_key(
        read_table(spark, data_dir, "user_tags"), "user_id", "tag", "tags"
    )


TAGS_BY_USER_SQL = """
SELECT user_id, count(*) AS n, list(tag ORDER BY tag NULLS FIRST) AS tags
FROM user_tags
GROUP BY user_id
"""


def tag_pages_by_user(
    spark: SparkSession, data_dir: str, page_size: int = 50
) -> DataFrame:
    """Paginate each user's sorted tags to bound the row size for users with many tags."""
    tags = read_table(spark, data_dir, "user_tags")
    return list_pages_by_key(tags, "user_id", "tag", "tags", page_size)


TAG_PAGES_BY_USER_SQL = """
SELECT user_id, (place - 1) // 50 + 1 AS page_no, list(tag ORDER BY place) AS tags
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY tag NULLS FIRST) AS place
      FROM user_tags)
GROUP BY user_id, page_no
"""


def tags_concat_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each user's sorted tags into a single string."""
    return concat_by_key(
        read_table(spark, data_dir, "user_tags"), "user_id", "tag", "joined"
    )


TAGS_CONCAT_BY_USER_SQL = """
SELECT user_id, string_agg(coalesce(tag, 'null'), '' ORDER BY coalesce(tag, 'null')) AS joined
FROM user_tags
GROUP BY user_id
"""


def tags_join_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tags to scores on ``user_id`` with a null-safe many-to-many join."""
    scores = read_table(spark, data_dir, "user_scores").select(
        "user_id", "score_id", "score"
    )
    return many_to_many_join(
        read_table(spark, data_dir, "user_tags"), scores, ["user_id"]
    )


TAGS_JOIN_SCORES_SQL = """
SELECT tags.user_id, tag, score_id, score
FROM user_tags AS tags
JOIN user_scores AS scores ON tags.user_id IS NOT DISTINCT FROM scores.user_id
"""


def tags_cogroup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup tags and scores by user, including users present in only one table."""
    return cogroup_lists(
        "user_id",
        tags=read_table(spark, data_dir, "user_tags"),
        scores=read_table(spark, data_dir, "user_scores").select("user_id", "score"),
    )


TAGS_COGROUP_SCORES_SQL = """
SELECT coalesce(tagged.user_id, scored.user_id) AS user_id, coalesce(tags, []) AS tags,
       coalesce(scores, []) AS scores
FROM (SELECT user_id, list(tag ORDER BY tag NULLS FIRST) AS tags
      FROM user_tags GROUP BY user_id) AS tagged
FULL JOIN (SELECT user_id, list(score ORDER BY score NULLS FIRST) AS scores
           FROM user_scores GROUP BY user_id) AS scored
ON tagged.user_id IS NOT DISTINCT FROM scored.user_id
"""


def tag_weights(spark: SparkSession, data_dir: str, default: int = 0) -> DataFrame:
    """Look up each tag's weight in the word rules, using ``default`` for unmatched tags."""
    rules = read_table(spark, data_dir, "word_rules").withColumnRenamed("word", "tag")
    return lookup_join(read_table(spark, data_dir, "user_tags"), rules, ["tag"]).select(
        "user_id",
        "tag",
        F.coalesce("weight", F.lit(default)).alias("weight"),
        F.isnotnull("weight").alias("has_rule"),
    )


TAG_WEIGHTS_SQL = """
SELECT user_id, tag, coalesce(weight, 0) AS weight, word IS NOT NULL AS has_rule
FROM user_tags LEFT JOIN word_rules ON word = tag
"""


def average_age_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user count and mean age per tag."""
    tags = read_table(spark, data_dir, "user_tags")
    return user_stats_by_tag(tags, read_table(spark, data_dir, "app_users"))


AVERAGE_AGE_BY_TAG_SQL = f"""
SELECT tag, count(*) AS n_users, {MEAN_AGE} AS avg_age
FROM (SELECT DISTINCT * FROM user_tags WHERE tag IS NOT NULL) JOIN app_users ON id = user_id
GROUP BY tag
"""
