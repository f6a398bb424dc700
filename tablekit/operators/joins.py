"""Skew-aware joins that broadcast based on measured size and salt hot keys."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tablekit.functions.literals import array_literal
from tablekit.session import shuffle_partitions

BROADCAST_BYTES_SETTING = "spark.tablekit.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_FIELD = 16
_BUCKETS_PER_TASK = 16
_SPLITS_PER_TASK = 2
_MIN_ROWS_PER_SPLIT = 1000
_LEFT_DRIVEN_JOINS = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class KeySplits:
    """The number of splits (salt values) for each hash bucket of the join key."""

    pieces: tuple[int, ...] = (1,)

    @property
    def any_hot(self) -> bool:
        """Whether any key needs salting."""
        return max(self.pieces) > 1

    def pieces_of(self, on: Sequence[str]) -> Column:
        """Return the number of splits for each row's join key."""
        if len(self.pieces) == 1:
            return F.lit(self.pieces[0])
        return F.get(
            array_literal(self.pieces, "int"), _hash_bucket(on, len(self.pieces))
        )


def find_hot_keys(
    df: DataFrame, on: Sequence[str], weight: str | None = None
) -> KeySplits:
    """Plan splits for keys that exceed half the average shuffle partition size of ``df``.

    Rows are counted per hash bucket rather than per key. The scan reads only the key columns, and
    the data shuffled and collected is bounded by the number of tasks. If the keys have already
    been counted, ``weight`` names the count column.
    """
    num_tasks = shuffle_partitions(df.sparkSession)
    row_count = F.sum(weight) if weight else F.count("*")
    bucket_counts = df.groupBy(_hash_bucket(on, num_tasks * _BUCKETS_PER_TASK)).agg(
        row_count
    )
    return KeySplits(_compute_bucket_splits(dict(bucket_counts.collect()), num_tasks))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, set by ``spark.tablekit.broadcastBytes``."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its size is within ``spark.tablekit.broadcastBytes``."""
    row_bytes = sum(_estimate_field_bytes(field) for field in df.schema)
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= get_broadcast_threshold(
        df.sparkSession
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    splits: KeySplits | None = None,
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join a skewed ``left`` to a ``right`` that has few rows per key.

    Left rows with a hot key are salted across several tasks, and the matching right rows are
    replicated to each. Detecting hot keys evaluates ``left`` an extra time; pass ``splits`` from a
    cheaper DataFrame to avoid this. Splits affect only partitioning, never the result.
    """
    left, right, on = _salt_join_keys(
        left, right, on, splits or find_hot_keys(left, on)
    )
    return _equi_join(left, right, on, how, null_safe, where).drop("_piece")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, broadcasting it if small enough and salting otherwise."""
    if fits_broadcast(lookup):
        return _equi_join(df, F.broadcast(lookup), on, how, False, where)
    df, lookup, on = _salt_join_keys(df, lookup, on, find_hot_keys(df, on))
    # Without the hint, Spark could still broadcast a side based on its compressed file size.
    return _equi_join(df, lookup.hint("merge"), on, how, False, where).drop("_piece")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a null-safe inner join of two large DataFrames with duplicate keys on both sides.

    Keys that are skewed in either input or in the output are partitioned into a grid, so no task
    holds an entire hot key or writes a large share of the output.
    """
    left_splits, right_splits = _plan_grid_join(left, right, on)
    if left_splits.any_hot or right_splits.any_hot:
        return _grid_join(left, right, on, left_splits, right_splits)
    return _equi_join(left, right, on, "inner", True, None)


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the Cartesian product of ``left`` and ``right``, for zero-filled reports.

    A small ``right`` is collected into an array and exploded without shuffling ``left``. Otherwise
    the sides are joined block by block, so that the output is spread evenly across tasks.
    """
    if fits_broadcast(right):
        right_rows = right.agg(F.collect_list(F.struct(*right.columns))).scalar()
        return left.withColumn("_entries", right_rows).select(
            *left.columns, F.inline("_entries")
        )
    splits = KeySplits((2 * math.isqrt(shuffle_partitions(left.sparkSession)),))
    return _grid_join(left, right, [], splits, splits)


def _hash_bucket(on: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*on), F.lit(num_buckets)).cast("int")


def _compute_bucket_splits(
    bucket_sizes: Mapping[int, float], num_tasks: int
) -> tuple[int, ...]:
    """Return each hash bucket's split count, targeting half the average task size per split."""
    rows_per_split = max(
        sum(bucket_sizes.values()) / (num_tasks * _SPLITS_PER_TASK), _MIN_ROWS_PER_SPLIT
    )
    buckets = range(num_tasks * _BUCKETS_PER_TASK)
    return tuple(
        max(math.ceil(bucket_sizes.get(bucket, 0) / rows_per_split), 1)
        for bucket in buckets
    )


def _plan_grid_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[KeySplits, KeySplits]:
    """Plan splits that keep each grid cell's input and output within the per-task average."""
    num_tasks = shuffle_partitions(left.sparkSession)
    tagged_keys = left.select(*on, F.lit(True).alias("_left")).union(
        right.select(*on, F.lit(False))
    )
    is_left = F.col("_left")
    key_counts = tagged_keys.groupBy(*on).agg(
        F.count_if(is_left).alias("_l"), F.count_if(~is_left).alias("_r")
    )
    pair_count = F.col("_l").cast("double") * F.col("_r")
    bucket_stats = (
        key_counts.groupBy(
            _hash_bucket(on, num_tasks * _BUCKETS_PER_TASK).alias("bucket")
        )
        .agg(
            F.sum("_l").alias("left"),
            F.sum("_r").alias("right"),
            F.sum(pair_count).alias("pairs"),
            F.max_by(F.try_divide("_l", "_r"), pair_count).alias("aspect"),
        )
        .collect()
    )
    grid_rows, grid_cols, min_cells = (
        list(
            _compute_bucket_splits(
                {stats.bucket: stats[metric] for stats in bucket_stats}, num_tasks
            )
        )
        for metric in ("left", "right", "pairs")
    )
    for bucket, *_, aspect_ratio in bucket_stats:
        if grid_rows[bucket] * grid_cols[bucket] < min_cells[bucket]:
            # Square cells minimise replication for a given output size.
            ideal_rows = round(math.sqrt(min_cells[bucket] * aspect_ratio))
            grid_rows[bucket] = max(
                grid_rows[bucket], min(ideal_rows, min_cells[bucket])
            )
            grid_cols[bucket] = max(
                grid_cols[bucket], math.ceil(min_cells[bucket] / grid_rows[bucket])
            )
    return KeySplits(tuple(grid_rows)), KeySplits(tuple(grid_cols))


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        payload_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, AtomicType):
        payload_bytes = F.lit(0)
    else:
        payload_bytes = F.octet_length(F.to_json(field.name))
    return F.coalesce(payload_bytes, F.lit(0)).cast("bigint") + _BYTES_PER_FIELD


def _salt_join_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], splits: KeySplits
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Add the salt column ``_piece`` to both sides and to the join keys if any key is hot."""
    if not splits.any_hot:
        return left, right, on
    return *_salt_and_replicate(left, right, on, splits, "_piece"), [*on, "_piece"]


def _salt_and_replicate(
    to_salt: DataFrame,
    to_replicate: DataFrame,
    on: Sequence[str],
    splits: KeySplits,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each row of ``to_salt``, and copy each ``to_replicate`` row to all salts of its key."""
    if to_salt.select(*on).dtypes != to_replicate.select(*on).dtypes:
        raise TypeError(f"the keys {list(on)} must have the same types on both sides")
    num_salts = splits.pieces_of(on)
    # Row content and source partition ID are stable across task retries, unlike a random number or
    # a row counter. Including the partition ID spreads out exact duplicate rows.
    salt = F.pmod(F.xxhash64(*to_salt.columns, F.spark_partition_id()), num_salts).cast(
        "int"
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return to_salt.withColumn(salt_col, salt), to_replicate.withColumn(
        salt_col, all_salts
    )


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool,
    where: Column | None,
) -> DataFrame:
    if how not in _LEFT_DRIVEN_JOINS:
        raise ValueError(
            f"the join type must be one of {_LEFT_DRIVEN_JOINS}, not {how!r}"
        )
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if null_safe
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_splits: KeySplits,
    right_splits: KeySplits,
) -> DataFrame:
    left_cols = left.columns
    right_cols = [name for name in right.columns if name not in on]
    left, right = _salt_and_replicate(left, right, on, left_splits, "_grid_row")
    right, left = _salt_and_replicate(right, left, on, right_splits, "_grid_column")
    # The join key types must match exactly, including nullability, or Spark would shuffle twice.
    key_cols = [*on, "_grid_row", "_grid_column"]
    cell_key = (
        F.struct(*key_cols)
        .cast(left.select(*key_cols).schema.simpleString())
        .alias("_cell")
    )
    # The output can far exceed the input, so fix the task count instead of sizing by input bytes.
    num_tasks = shuffle_partitions(left.sparkSession)
    left = left.select(cell_key, *left_cols).repartition(num_tasks, "_cell")
    right = right.select(cell_key, *right_cols).repartition(num_tasks, "_cell")
    return left.join(right.hint("merge"), "_cell").drop("_cell")
