"""Globally ordered row numbers, running totals and slices, without a single-partition window."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.aggregates import sum_or_zero
from tablekit.functions.literals import array_literal
from tablekit.storage import checkpoint_reliably

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_INDEX_MASK = (1 << 33) - 1
_HISTOGRAM_BITS = 10
_MAX_SLICES_WITHOUT_SORT = 64


def index_in_partition() -> Column:
    """Return each row's zero-based index within its partition, in read order."""
    return F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "row_no"
) -> DataFrame:
    """Return ``df`` sorted by ``order_by``, with consecutive row numbers starting at 1.

    Each range partition numbers its own rows, offset by the row count of the preceding partitions.
    """
    sorted_df = _sort_and_checkpoint(df, order_by)
    row_no = _partition_prefix_sum(sorted_df, F.lit(1)) + index_in_partition() + 1
    return sorted_df.select(row_no.alias(name), "*")


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``value_col``, including the current row."""
    sorted_df = _sort_and_checkpoint(df, order_by)
    partition_offset = _partition_prefix_sum(sorted_df, F.col(value_col))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_carried": partition_offset}
        )
        .withColumn(
            name,
            F.col("_carried")
            + F.coalesce(F.sum(value_col).over(running_window), F.lit(0)),
        )
        .drop("_range", "_carried")
    )


def top_n_rows(df: DataFrame, limit: int, highest: str, then: str) -> DataFrame:
    """Return the top ``limit`` rows by ``highest``, numbered from 1.

    Ties are broken by ``then``, ascending. Each task keeps only its local top rows, and the
    collected list never exceeds ``limit``.
    """
    top_rows = df.orderBy(F.desc(highest), then).limit(limit)
    sortable_row = F.struct(
        F.isnull(highest), -F.col(highest), then, F.struct("*").alias("row")
    )
    return (
        top_rows.agg(F.sort_array(F.collect_list(sortable_row)).alias("entries"))
        .select(F.posexplode("entries").alias("index", "entry"))
        .select((F.col("index") + 1).alias("row_no"), "entry.row.*")
    )


def collect_first_n(df: DataFrame, limit: int, value_col: str, by: str) -> Column:
    """Collect ``value_col`` from the first ``limit`` rows, ordered by ``by``, into an array."""
    sorted_df = df.select(
        F.col(by).alias("by"), F.col(value_col).alias("value")
    ).orderBy("by")
    return (
        sorted_df.limit(limit)
        .agg(F.sort_array(F.collect_list(F.struct("*")))["value"])
        .scalar()
    )


def with_slice_number(
    df: DataFrame, key: str, num_slices: int, name: str = "slice_no"
) -> DataFrame:
    """Assign rows, ordered by a unique integer ``key``, to contiguous slices of near-equal size.

    With N rows, slice i starts at position ``i * N // num_slices``. For small slice counts, the
    boundary keys are found by scanning only the key column, and the rows are never shuffled.
    """
    if num_slices < 1:
        raise ValueError("there must be at least one slice")
    row_count, min_key, max_key = df.agg(
        F.count("*"), F.min(key), F.max(key)
    ).collect()[0]
    if row_count == 0 or num_slices == 1:
        return df.withColumn(name, F.lit(0))
    if num_slices > _MAX_SLICES_WITHOUT_SORT:
        slice_no = F.expr(f"cast((_row_no * {num_slices} - 1) div {row_count} as int)")
        return (
            with_row_number(df, [key], "_row_no")
            .withColumn(name, slice_no)
            .drop("_row_no")
        )
    start_positions = [
        index * row_count // num_slices for index in range(1, num_slices)
    ]
    boundaries = _keys_at_positions(
        df, F.col(key).cast("bigint"), start_positions, max_key - min_key
    )
    return df.withColumn(
        name, sum((F.col(key) >= boundary).cast("int") for boundary in boundaries)
    )


def _sort_and_checkpoint(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort and checkpoint, because the sampled range partition bounds vary between evaluations.

    The source partition ID is the last sort key, so a long run of ties can span partitions.
    """
    tagged = df.withColumn("_source", F.spark_partition_id())
    return checkpoint_reliably(tagged.orderBy(*order_by, "_source").drop("_source"))


def _partition_prefix_sum(df: DataFrame, value: Column) -> Column:
    """Return the sum of ``value`` over all partitions preceding the current row's partition."""
    partition_sums = dict(
        df.groupBy(F.spark_partition_id()).agg(sum_or_zero(value)).collect()
    )
    ordered_sums = (
        partition_sums.get(partition, 0)
        for partition in range(max(partition_sums, default=0) + 1)
    )
    prefix_sums = list(accumulate(ordered_sums, initial=0))
    return F.get(array_literal(prefix_sums, "bigint"), F.spark_partition_id())


def _keys_at_positions(
    df: DataFrame, key: Column, positions: Sequence[int], key_span: int
) -> list[int]:
    """Find exact order statistics by radix selection, resolving more key bits with each histogram.

    Every pass after the first filters on narrow key ranges, so the scan can skip most files.
    """
    searches = [(0, position) for position in positions]
    resolved_prefix, candidates = F.lit(0), df
    remaining_bits = max(key_span.bit_length(), 1)
    while remaining_bits:
        remaining_bits = max(remaining_bits - _HISTOGRAM_BITS, 0)
        next_prefix = F.shiftright(key, remaining_bits)
        bins = sorted(
            candidates.groupBy(resolved_prefix.alias("prefix"), next_prefix)
            .count()
            .collect()
        )
        searches = [
            _locate_bin(bins, prefix, position) for prefix, position in searches
        ]
        bin_starts = {prefix << remaining_bits for prefix, _ in searches}
        bin_filters = (
            key.between(start, start + 2**remaining_bits - 1)
            for start in sorted(bin_starts)
        )
        resolved_prefix = next_prefix
        candidates = df.filter(reduce(operator.or_, bin_filters))
    return [prefix for prefix, _ in searches]


def _locate_bin(
    bins: Sequence[tuple[int, int, int]], prefix: int, position: int
) -> tuple[int, int]:
    """Return the bin containing ``position`` among keys with ``prefix``, and the offset in it."""
    for bin_prefix, next_prefix, count in bins:
        if bin_prefix == prefix:
            if position < count:
                return next_prefix, position
            position -= count
    raise RuntimeError("the rows changed while they were being sliced")
