"""Aggregates with a default for empty input. Both support partial (map-side) aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, or return 0 if there are none. Integer sums are exact in 64 bits."""
    return F.coalesce(F.sum(value), F.lit(0))


def mean_or_nan(value: Column | str) -> Column:
    """Return the exact sum of the non-null values divided by their count, or NaN if there are none.

    Unlike ``avg``, which sums doubles, the result does not depend on partitioning.
    """
    return F.coalesce(F.try_divide(F.sum(value), F.count(value)), F.lit(float("nan")))
