"""Helpers for splitting and concatenating text, without case folding, trimming or normalisation."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_lines(text: Column) -> Column:
    """Split on LF, CRLF or CR, keeping empty lines. Text without a CR skips regex matching."""
    return F.when(text.contains("\r"), F.split(text, r"\r\n?|\n")).otherwise(
        F.split(text, "\n")
    )


def split_fields(text: Column, separator: str) -> Column:
    """Split on a single-character separator, dropping only trailing empty fields.

    An empty string yields one empty field, a string of only separators yields an empty array, and
    null yields null.
    """
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    trimmed = F.rtrim(text, F.lit(separator))
    only_separators = text.startswith(separator) & (trimmed == "")
    return F.when(only_separators, F.array()).otherwise(
        F.split(trimmed, re.escape(separator))
    )


def split_words(text: Column) -> Column:
    """Split on single spaces; leading or consecutive spaces produce empty words."""
    return split_fields(text, " ")


def nonempty_words(text: Column) -> Column:
    """Split on spaces and drop empty strings."""
    return F.array_remove(F.split(text, " "), "")


def null_to_string(text: Column) -> Column:
    """Replace null with the string ``"null"``, so it doesn't propagate through concatenation."""
    return F.coalesce(text, F.lit("null"))
