"""Epoch-aligned intervals and sliding windows, independent of the session time zone."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_time(time: Column, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def floor_time(time: Column, width: timedelta) -> Column:
    """Round ``time`` down to the start of its interval of size ``width``."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(width)))
    )


def interval_number(time: Column, width: timedelta) -> Column:
    """Return the index of the ``width`` interval containing ``time``; negative before the epoch."""
    return F.call_function(
        "div", F.unix_micros(floor_time(time, width)), F.lit(to_micros(width))
    )


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(interval_number(time, DAY).cast("int"))


def utc_hour_label(time: Column) -> Column:
    """Format a timestamp's UTC hour as a path-safe label, such as ``2025-05-14T22``."""
    hour = F.pmod(interval_number(time, HOUR), F.lit(24)).cast("string")
    return F.concat(utc_date(time).cast("string"), F.lit("T"), F.lpad(hour, 2, "0"))


@dataclass(frozen=True)
class SlidingWindows:
    """End-exclusive windows of duration ``length`` that start at every multiple of ``slide``."""

    length: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def pane(self) -> timedelta:
        """The largest interval that never crosses a window boundary: the GCD of length and slide.

        Pre-aggregating by pane processes each row once, instead of once per window.
        """
        return timedelta(
            microseconds=math.gcd(to_micros(self.length), to_micros(self.slide))
        )

    def require_multiple_of(self, interval: timedelta) -> None:
        """Raise ``ValueError`` unless length and slide are multiples of the batch ``interval``."""
        if self.pane % interval:
            raise ValueError(
                f"window length and slide must be multiples of the batch interval ({interval})"
            )

    def around(self, time: Column) -> Column:
        """Emit one row per window containing ``time``, as a ``window`` struct of start and end."""
        length, slide = (
            f"{to_micros(duration)} microseconds"
            for duration in (self.length, self.slide)
        )
        return F.window(time, length, slide).alias("window")

    def start_micros(self, time: Column) -> Column:
        """Return the start times of all windows containing ``time``, in epoch microseconds."""
        first_start = F.unix_micros(self._first_start(time))
        return F.sequence(
            first_start, F.unix_micros(time), F.lit(to_micros(self.slide))
        )

    def first_end(self, time: Column) -> Column:
        """Return the end of the earliest window containing ``time``."""
        return shift_time(self._first_start(time), self.length)

    def _first_start(self, time: Column) -> Column:
        return floor_time(shift_time(time, self.slide - self.length), self.slide)
