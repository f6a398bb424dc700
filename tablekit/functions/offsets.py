"""Bitmask encoding for sets of topic offsets. Offsets are dense, so each row packs 64 of them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def offset_block(offset: Column) -> Column:
    """Return the index of the 64-offset block that contains ``offset``."""
    return F.shiftright(offset, 6)


def offset_bit(offset: Column) -> Column:
    """Return the single-bit mask for ``offset`` within its block."""
    bit_index = offset.bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
