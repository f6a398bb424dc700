"""Per-key aggregates and lists. Null keys always form their own group.

The aggregates use partial aggregation, so a hot key shuffles one row per task. The list operators
shuffle each distinct value once with its count and expand the duplicates at the end. Each list is a
single array value and must fit in memory; :func:`list_pages_by_key` has no such limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tablekit.functions.aggregates import sum_or_zero
from tablekit.functions.text import null_to_string
from tablekit.operators.joins import salted_join
from tablekit.operators.ordering import with_row_number


def count_by_key(df: DataFrame, *keys: Column | str, name: str = "n") -> DataFrame:
    """Count the rows for each key."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def sum_by_key(df: DataFrame, key: str, value_col: str, start: int = 0) -> DataFrame:
    """Sum each key's values, adding ``start`` once per key regardless of partitioning."""
    return df.groupBy(key).agg((sum_or_zero(value_col) + start).alias("total"))


def mean_by_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return ``n``, ``total`` and ``mean`` of each key's non-null values.

    ``mean`` is null if the key has no non-null values.
    """
    totals = df.groupBy(key).agg(
        F.count(value_col).alias("n"), sum_or_zero(value_col).alias("total")
    )
    return totals.withColumn("mean", F.try_divide("total", "n"))


def aggregate_in_two_levels(
    df: DataFrame,
    key: str,
    part: str,
    within: Sequence[Column],
    across: Sequence[Column],
) -> DataFrame:
    """Aggregate by ``key`` and ``part`` using ``within``, then by ``key`` using ``across``.

    Subgroups come from a column rather than physical partitions, so the result is deterministic.
    """
    return df.groupBy(key, part).agg(*within).groupBy(key).agg(*across)


def value_counts_by_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each key's row count ``n`` and ``runs``, an ascending array of ``(value, copies)``."""
    counts = count_by_key(df, key, value_col, name="_copies")
    return _group_after_shuffle(counts, key).agg(
        F.sum("_copies").alias("n"), _collect_runs(value_col).alias("runs")
    )


def list_by_key(df: DataFrame, key: str, value_col: str, name: str) -> DataFrame:
    """Return each key's row count ``n`` and all its values, ascending with nulls first."""
    runs = value_counts_by_key(df, key, value_col)
    return runs.select(key, "n", _expand_runs(F.col("runs")).alias(name))


def concat_by_key(df: DataFrame, key: str, value_col: str, name: str) -> DataFrame:
    """Concatenate each key's strings in ascending order, rendering nulls as ``null``."""
    runs = value_counts_by_key(
        df.withColumn(value_col, null_to_string(F.col(value_col))), key, value_col
    )
    strings = F.transform(
        "runs", lambda run: F.repeat(run["value"], run["copies"].cast("int"))
    )
    return runs.select(key, F.array_join(strings, "").alias(name))


def cogroup_lists(key: str, **dfs: DataFrame) -> DataFrame:
    """Cogroup DataFrames by ``key`` into one list column per input, keeping unmatched keys.

    Each input has ``key`` and one value column, and its keyword names the output column. The inputs
    are unioned and grouped together, which avoids shuffling lists for a join.
    """
    unioned = None
    for name, df in dfs.items():
        (value_col,) = (column for column in df.columns if column != key)
        tagged = df.select(
            key, F.lit(name).alias("_side"), F.col(value_col).alias(name)
        )
        unioned = (
            tagged
            if unioned is None
            else unioned.unionByName(tagged, allowMissingColumns=True)
        )
    counts = count_by_key(unioned, key, "_side", *dfs, name="_copies")
    list_cols = [
        _expand_runs(_collect_runs(name, F.col("_side") == name)).alias(name)
        for name in dfs
    ]
    return _group_after_shuffle(counts, key).agg(*list_cols)


def list_pages_by_key(
    df: DataFrame, key: str, value_col: str, name: str, page_size: int
) -> DataFrame:
    """Paginate each key's values, ascending with nulls first, with ``page_no`` starting at 1.

    No collected list exceeds one page, so this scales to keys of any size.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one value")
    numbered = with_row_number(df.select(key, value_col), [key, value_col], "_row_no")
    key_offsets = numbered.groupBy(key).agg(F.min("_row_no").alias("_first_row_no"))
    page_no = F.expr(f"(_row_no - _first_row_no) div {page_size} + 1").alias("page_no")
    page_values = F.sort_array(F.collect_list(F.struct(value_col)))[value_col]
    joined = salted_join(numbered, key_offsets, [key], null_safe=True)
    return joined.groupBy(key, page_no).agg(page_values.alias(name))


def _group_after_shuffle(counts: DataFrame, key: str) -> GroupedData:
    """Repartition before grouping, as partial aggregation saves nothing on distinct values."""
    return counts.repartition(key).groupBy(key)


def _collect_runs(value_col: str, where: Column | None = None) -> Column:
    run = F.struct(F.col(value_col).alias("value"), F.col("_copies").alias("copies"))
    return F.sort_array(F.collect_list(run if where is None else F.when(where, run)))


def _expand_runs(runs: Column) -> Column:
    return F.flatten(
        F.transform(
            runs, lambda run: F.array_repeat(run["value"], run["copies"].cast("int"))
        )
    )
