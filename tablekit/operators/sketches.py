"""Single-pass sketches with bounded memory use.

Sketches are merged in two stages, so the final task merges a bounded number of them regardless of
the number of input partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 256
# A frequent-items sketch with m counters overestimates by at most 3.5 / m of the row count.
_COUNTERS_PER_SHARE = 8
# A quantile sketch of this size has a rank error of about 0.04% of the row count.
_QUANTILE_SKETCH_SIZE = 8192


def frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Find the heavy hitters that make up at least ``1 / one_in`` of the non-null values.

    Returns ``column``, ``n_estimate`` and the exact ``total``. There are no false negatives, values
    below half the threshold are never reported, and estimates are within ``total / one_in / 2``.
    """
    num_counters = one_in * _COUNTERS_PER_SHARE
    sketch_df = _merged_sketch(
        df.select(F.col(column).alias("value")),
        F.expr(f"approx_top_k_accumulate(value, {num_counters})"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})"),
    )
    candidates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
    estimates = sketch_df.select(candidates.alias(column, "n_estimate"), "total")
    return estimates.filter(F.col("n_estimate") * one_in >= F.col("total"))


def split_points(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Find boundary keys that split the rows into ``num_ranges`` ranges of roughly equal size.

    Returns ``split_no`` (starting at 1), ``split_key`` and the exact ``total``, or no rows for
    empty input. The sketch stores 64-bit integers, whereas ``percentile_approx`` would lose
    precision for keys above 2**53.
    """
    if num_ranges < 1:
        raise ValueError("there must be at least one range")
    sketch_df = _merged_sketch(
        df.select(F.col(key).cast("bigint").alias("value")),
        F.kll_sketch_agg_bigint("value", _QUANTILE_SKETCH_SIZE),
        F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE),
    )
    ranks = F.lit([index / num_ranges for index in range(num_ranges)])
    bounds = F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", ranks))
    return sketch_df.select(bounds.alias("split_no", "split_key"), "total").filter(
        "split_no > 0"
    )


def _merged_sketch(df: DataFrame, build_expr: Column, merge_expr: Column) -> DataFrame:
    """Return one row of ``sketch`` and ``total``, or no rows if there are no non-null values."""
    partial = (
        df.filter(F.col("value").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(build_expr.alias("sketch"), F.count("*").alias("total"))
    )
    return partial.groupBy(F.lit("all")).agg(
        merge_expr.alias("sketch"), F.sum("total").alias("total")
    )
