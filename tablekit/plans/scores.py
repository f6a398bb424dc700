"""Queries over user scores."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.aggregates import sum_or_zero
from tablekit.functions.aggregators import day_streaks
from tablekit.operators.batches import map_batches
from tablekit.operators.custom_aggregate import aggregate_by_key
from tablekit.operators.keyed import (
    aggregate_in_two_levels,
    count_by_key,
    mean_by_key,
    sum_by_key,
    value_counts_by_key,
)
from tablekit.operators.layout import bucket_number, partition_report, resize
from tablekit.operators.ordering import collect_first_n, with_slice_number
from tablekit.sources.tables import read_table
from tablekit.storage import materialize_table, new_work_folder

# Prefix for slice tags: "partition number" in Chinese, followed by a full-width colon.
SLICE_TAG = "分区号："


def scores_doubled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double each score, casting to bigint to avoid overflow."""
    doubled = (F.col("score").cast("bigint") * 2).alias("doubled")
    return read_table(spark, data_dir, "user_scores").select("score_id", doubled)


SCORES_DOUBLED_SQL = "SELECT score_id, score::BIGINT * 2 AS doubled FROM user_scores"


def scores_shared_factor(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """Scale scores in PyArrow batches by a factor shared across all workers."""
    scores = read_table(spark, data_dir, "user_scores").select("score_id", "score")
    return map_batches(
        scores, _scale_scores, "score_id bigint, scaled bigint", setting=factor
    )


SCORES_SHARED_FACTOR_SQL = (
    "SELECT score_id, score::BIGINT * 10 AS scaled FROM user_scores"
)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row score summary: counts, sum, first values by ID and smallest values."""
    scores = read_table(spark, data_dir, "user_scores")
    non_null_scores = scores.filter(F.isnotnull("score"))
    first_two = collect_first_n(non_null_scores, 2, "score", by="score_id")
    totals = scores.agg(
        F.count("*").alias("n_rows"),
        F.count("score").alias("n_scores"),
        sum_or_zero("score").alias("total"),
    )
    return totals.withColumns(
        {
            "first_score": F.get(first_two, 0),
            "first_two": first_two,
            "smallest_two": collect_first_n(non_null_scores, 2, "score", by="score"),
        }
    )


SCORE_SUMMARY_SQL = """
SELECT n_rows, len(by_id) AS n_scores, coalesce(list_sum(by_id), 0)::BIGINT AS total,
       by_id[1] AS first_score, by_id[1:2] AS first_two, list_sort(by_id)[1:2] AS smallest_two
FROM (SELECT count(*) AS n_rows,
             coalesce(list(score ORDER BY score_id) FILTER (score IS NOT NULL), []) AS by_id
      FROM user_scores)
"""


def score_slice_tags(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Split scores in ID order into contiguous slices of near-equal size and tag each row."""
    scores = read_table(spark, data_dir, "user_scores").select("score_id", "score")
    tag = F.concat(F.lit(SLICE_TAG), F.col("slice_no").cast("string"))
    return with_slice_number(scores, "score_id", slices).withColumn("tag", tag)


SCORE_SLICE_TAGS_SQL = f"""
SELECT score_id, score,
       ((row_number() OVER (ORDER BY score_id) * 4 - 1) // count(*) OVER ())::INTEGER AS slice_no,
       '{SLICE_TAG}' || slice_no AS tag
FROM user_scores
"""


def score_parity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write scores partitioned by ``score % 2`` and return summary statistics per partition."""
    scores = read_table(spark, data_dir, "user_scores").select("*", _score_parity())
    materialized = materialize_table(
        scores, new_work_folder(spark, "parity-groups"), subfolder_by="remainder"
    )
    return materialized.groupBy("remainder").agg(
        F.count("*").alias("n"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.sum("score").alias("total"),
    )


SCORE_PARITY_GROUPS_SQL = """
SELECT score % 2 AS remainder, count(*) AS n, min(score) AS min_score, max(score) AS max_score,
       sum(score)::BIGINT AS total
FROM user_scores
GROUP BY remainder
"""


def low_score_parity_members(
    spark: SparkSession, data_dir: str, below: int = 10
) -> DataFrame:
    """List the distinct scores below a threshold and their counts, grouped by ``score % 2``."""
    low_scores = read_table(spark, data_dir, "user_scores").filter(
        F.col("score") < below
    )
    value_counts = value_counts_by_key(
        low_scores.select(_score_parity(), "score"), "remainder", "score"
    )
    return value_counts.selectExpr(
        "remainder", "runs.value AS members", "runs.copies AS copies", "n"
    )


LOW_SCORE_PARITY_MEMBERS_SQL = """
SELECT score % 2 AS remainder, list(score ORDER BY score) AS members,
       list(found ORDER BY score) AS copies, sum(found)::BIGINT AS n
FROM (SELECT score, count(*) AS found FROM user_scores WHERE score < 10 GROUP BY score)
GROUP BY remainder
"""


def score_sum_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's scores, returning zero if they are all null."""
    return sum_by_key(read_table(spark, data_dir, "user_scores"), "user_id", "score")


SCORE_SUM_BY_USER_SQL = """
SELECT user_id, coalesce(sum(score), 0)::BIGINT AS total FROM user_scores GROUP BY user_id
"""


def score_mean_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of each user's scores."""
    means = mean_by_key(read_table(spark, data_dir, "user_scores"), "user_id", "score")
    return means.withColumnsRenamed({"n": "n_scores", "mean": "mean_score"})


SCORE_MEAN_BY_USER_SQL = """
SELECT user_id, count(score) AS n_scores, coalesce(sum(score), 0)::BIGINT AS total,
       sum(score)::DOUBLE / count(score) AS mean_score
FROM user_scores
GROUP BY user_id
"""


def score_daily_best_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's daily maximum scores."""
    return aggregate_in_two_levels(
        read_table(spark, data_dir, "user_scores").filter(F.isnotnull("score")),
        key="user_id",
        part="scored_on",
        within=[F.max("score").alias("best")],
        across=[F.count("*").alias("n_days"), F.sum("best").alias("best_sum")],
    )


SCORE_DAILY_BEST_SUM_SQL = """
SELECT user_id, count(*) AS n_days, sum(best)::BIGINT AS best_sum
FROM (SELECT user_id, max(score) AS best FROM user_scores GROUP BY user_id, scored_on)
WHERE best IS NOT NULL
GROUP BY user_id
"""


def score_streaks_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's longest streak of consecutive scoring days using a Python aggregator."""
    scores = read_table(spark, data_dir, "user_scores")
    fields = ("scored_on", "score")
    streaks = aggregate_by_key(
        scores, "user_id", F.struct(*fields), day_streaks(*fields), "found"
    )
    return streaks.select("user_id", "found.*")


SCORE_STREAKS_BY_USER_SQL = """
WITH days AS (
    SELECT user_id, scored_on, sum(score) AS total,
           scored_on - (row_number() OVER (PARTITION BY user_id ORDER BY scored_on))::INTEGER AS run
    FROM user_scores WHERE scored_on IS NOT NULL AND score IS NOT NULL GROUP BY user_id, scored_on
), streaks AS (
    SELECT user_id, count(*) AS n, min(scored_on) AS first_day, sum(total) AS total
    FROM days GROUP BY user_id, run
    UNION ALL SELECT DISTINCT user_id, 0, NULL, 0 FROM user_scores
)
SELECT user_id, sum(n)::BIGINT AS n_days, count(first_day) AS n_streaks, max(n) AS longest_days,
       first(first_day ORDER BY n DESC, first_day) AS longest_start,
       first(total ORDER BY n DESC, first_day)::BIGINT AS longest_total
FROM streaks
GROUP BY user_id
"""


def scores_bucketed_by_user(
    spark: SparkSession, data_dir: str, num_buckets: int = 2
) -> DataFrame:
    """Write scores bucketed by user and count the rows per user and bucket."""
    scores = read_table(spark, data_dir, "user_scores")
    bucketed = scores.withColumn("bucket_no", bucket_number("user_id", num_buckets))
    materialized = materialize_table(
        bucketed, new_work_folder(spark, "score-buckets"), subfolder_by="bucket_no"
    )
    return count_by_key(materialized, "user_id", "bucket_no")


def partition_layout_report(
    spark: SparkSession, data_dir: str, pieces: int | None = None
) -> DataFrame:
    """Report the scores' partition layout, as read or after resizing to ``pieces`` partitions."""
    scores = read_table(spark, data_dir, "user_scores")
    return partition_report(
        scores if pieces is None else resize(scores, pieces), "score"
    )


def _score_parity() -> Column:
    return (F.col("score") % 2).alias("remainder")


def _scale_scores(batch: pa.RecordBatch, factor: int) -> pa.RecordBatch:
    scaled = pc.multiply_checked(batch["score"].cast(pa.int64()), factor)
    return pa.record_batch({"score_id": batch["score_id"], "scaled": scaled})
