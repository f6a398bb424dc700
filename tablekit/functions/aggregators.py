"""Aggregators not built into Spark, for use with ``tablekit.operators.custom_aggregate``."""

import math
from collections import Counter
from datetime import date
from itertools import groupby

from tablekit.operators.custom_aggregate import Aggregator


def day_streaks(day_col: str, value_col: str) -> Aggregator:
    """Count streaks of consecutive days with a non-null ``value_col`` and summarise the longest.

    The buffer holds one total per day, so it grows with the number of days rather than records.
    Ties for the longest streak go to the earliest.
    """

    def update(totals: Counter, records: list[dict]) -> Counter:
        for record in records:
            if record[day_col] is not None and record[value_col] is not None:
                totals[record[day_col].toordinal()] += record[value_col]
        return totals

    def finish(totals: Counter) -> tuple:
        runs = groupby(enumerate(sorted(totals)), key=lambda pair: pair[1] - pair[0])
        streaks = [[ordinal for _, ordinal in run] for _, run in runs]
        longest = max(streaks, key=len, default=[])
        start_date = date.fromordinal(longest[0]) if longest else None
        return (
            len(totals),
            len(streaks),
            len(longest),
            start_date,
            sum(map(totals.get, longest)),
        )

    result_type = (
        "struct<n_days bigint, n_streaks bigint, longest_days bigint, longest_start date, "
        "longest_total bigint>"
    )
    return Aggregator(Counter, update, _merge_counters, finish, result_type)


def trimmed_mean(value_col: str, percent: int) -> Aggregator:
    """Average an integer column after trimming ``percent`` percent of the values from each tail.

    The number of values to trim is rounded down. The buffer holds a record count per distinct
    value. The mean is NaN if no values remain.
    """
    if not 0 <= percent <= 50:
        raise ValueError("each end can lose from 0 to 50 percent")

    def update(counts: Counter, records: list[dict]) -> Counter:
        counts.update(record[value_col] for record in records)
        return counts

    def finish(counts: Counter) -> tuple:
        n_non_null = counts.total() - counts[None]
        n_per_tail = n_non_null * percent // 100
        n_below = 0
        kept_counts = {}
        for value in sorted(counts.keys() - {None}):
            n = min(n_below + counts[value], n_non_null - n_per_tail) - max(
                n_below, n_per_tail
            )
            n_below += counts[value]
            if n > 0:
                kept_counts[value] = n
        n_kept = sum(kept_counts.values())
        mean = (
            sum(value * n for value, n in kept_counts.items()) / n_kept
            if n_kept
            else math.nan
        )
        return (
            counts.total(),
            n_kept,
            min(kept_counts, default=None),
            max(kept_counts, default=None),
            mean,
        )

    result_type = "struct<n bigint, n_kept bigint, min_kept int, max_kept int, trimmed_mean double>"
    return Aggregator(Counter, update, _merge_counters, finish, result_type)


def _merge_counters(counts: Counter, others: Counter) -> Counter:
    """Merge in place, because Counter's ``+`` operator would drop zero and negative totals."""
    counts.update(others)
    return counts
