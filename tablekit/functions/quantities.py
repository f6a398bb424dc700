"""Parsing and validation of order quantities in message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Producers pad payloads with spaces, line endings and other characters up to U+0020.
_PADDING_PATTERN = r"[\x00-\x20]*+"
_INTEGER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?[0-9]++{_PADDING_PATTERN}\z"
_BLANK_PATTERN = rf"\A{_PADDING_PATTERN}\z"


def quantity(payload: Column) -> Column:
    """Parse a payload as a 32-bit integer, ignoring padding. Return null if it is invalid."""
    return F.when(payload.rlike(_INTEGER_PATTERN), payload.try_cast("int"))


def reject_reason(payload: Column) -> Column:
    """Return the reason a payload is not a valid quantity, or null if it is valid."""
    return (
        F.when(payload.isNull(), "missing")
        .when(payload.rlike(_BLANK_PATTERN), "blank")
        .when(~payload.rlike(_INTEGER_PATTERN), "not_integer")
        .when(payload.try_cast("int").isNull(), "out_of_range")
    )
