"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Spark pushes a downstream filter below a plain projection by inlining the expression into the
    filter, which parses every row again. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(value))
