"""Look up the narrowest range containing a 32-bit number, among nested and overlapping ranges.

A ``BETWEEN`` join would compare every row with every range and duplicate rows that match several.
Instead, the ranges are first flattened into disjoint segments and bucketed into fixed-width cells.
Each row then does one hash lookup on its cell and matches at most one segment. Dense cells are
subdivided so that no lookup compares against more than 256 segments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.evaluation import pushdown_barrier
from tablekit.operators.joins import lookup_join
from tablekit.storage import materialize

_NUMBER_BITS = 32
_CELL_BITS = 16
_FINE_CELL_WIDTH = 256


def with_narrowest_range(df: DataFrame, value_col: str, ranges: DataFrame) -> DataFrame:
    """Add the columns of the narrowest range containing ``value_col``, or nulls if none matches.

    ``ranges`` has the inclusive bounds ``first`` and ``last``, plus any columns to add. Ties go to
    the lowest value in those columns. Ranges with null or reversed bounds never match.
    """
    segments = materialize(_flatten_ranges(ranges))
    # There are only 65,536 cells, so the collected list is bounded.
    dense_counts = (
        segments.groupBy("_cell").count().filter(F.col("count") > _FINE_CELL_WIDTH)
    )
    dense_cells = [cell for cell, _ in dense_counts.collect()]

    def to_join_key(value: Column) -> Column:
        width = F.when(_cell(value).isin(dense_cells), _FINE_CELL_WIDTH).otherwise(
            2**_CELL_BITS
        )
        return value.cast("bigint") - F.pmod(value, width)

    start = F.col("_start")
    end = F.col("_end")
    value = F.col(value_col)
    segment_keys = F.sequence(
        to_join_key(start), to_join_key(end - 1), F.lit(_FINE_CELL_WIDTH)
    )
    joined = lookup_join(
        df.withColumn("_key", to_join_key(value)),
        segments.drop("_cell").withColumn("_key", F.explode(segment_keys)),
        ["_key"],
        where=(value >= start) & (value < end),
    )
    return joined.drop("_key", "_start", "_end")


def _flatten_ranges(ranges: DataFrame) -> DataFrame:
    """Split at every range and cell boundary, and keep the narrowest range for each segment."""
    payload_cols = [name for name in ranges.columns if name not in ("first", "last")]
    ranges = ranges.select(pushdown_barrier(F.struct("*")).alias("range")).select(
        "range.*"
    )
    intervals = ranges.filter(F.col("first") <= F.col("last")).select(
        F.col("first").cast("bigint").alias("low"),
        (F.col("last").cast("bigint") + 1).alias("high"),
        F.struct((F.col("last") - F.col("first")).alias("_width"), *payload_cols).alias(
            "winner"
        ),
    )
    cells = F.sequence(_cell(F.col("low")), _cell(F.col("high") - 1))
    boundaries = F.concat(F.array("low", "high"), F.transform(cells, _cell_start))
    segment_starts = intervals.select(F.explode(boundaries).alias("_start")).distinct()
    probes = _explode_levels(segment_starts).withColumn(
        "block", F.expr("shiftright(_start, level)")
    )
    best_matches = (
        probes.join(_covering_blocks(intervals), ["level", "block"], "left")
        .groupBy(_cell(F.col("_start")).alias("_cell"), "_start")
        .agg(F.min("winner").alias("winner"))
    )
    next_start = F.lead("_start").over(Window.partitionBy("_cell").orderBy("_start"))
    return (
        best_matches.withColumn(
            "_end", F.coalesce(next_start, _cell_start(F.col("_cell") + 1))
        )
        .filter(F.col("winner").isNotNull())
        .select("_cell", "_start", "_end", *(f"winner.{name}" for name in payload_cols))
    )


def _covering_blocks(intervals: DataFrame) -> DataFrame:
    """Decompose intervals into the fewest dyadic blocks, keeping the narrowest range per block.

    A number falls in one aligned block per power-of-two size, so 33 equality lookups find its
    ranges regardless of nesting depth.
    """
    block_bounds = _explode_levels(intervals).withColumns(
        {
            "first_block": F.expr("shiftright(low - 1, level) + 1"),
            "last_block": F.expr("shiftright(high, level) - 1"),
        }
    )
    # An end block whose sibling is also in the interval is covered by their parent block.
    is_unpaired = "(block = first_block AND block % 2 = 1) OR (block = last_block AND block % 2 = 0)"
    return (
        block_bounds.filter("first_block <= last_block")
        .withColumn("block", F.explode(F.array("first_block", "last_block")))
        .filter(is_unpaired)
        .groupBy("level", "block")
        .agg(F.min("winner").alias("winner"))
    )


def _explode_levels(df: DataFrame) -> DataFrame:
    return df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_NUMBER_BITS))))


def _cell(value: Column) -> Column:
    return F.shiftright(value.cast("bigint"), _CELL_BITS)


def _cell_start(cell: Column) -> Column:
    return F.shiftleft(cell, _CELL_BITS)
