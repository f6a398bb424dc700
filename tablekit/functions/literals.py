"""Literals that are too large to build element by element."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence[int | str], element_type: str) -> Column:
    """Return an array literal that is sent to the JVM in one call and constant-folded once."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
