"""Custom Python aggregates with partial (map-side) aggregation.

Spark's Python aggregates shuffle each entire group to one task. Here each task aggregates its rows
into one buffer per key, and only the buffers are shuffled. Python is called once per key and batch,
so prefer Spark's built-in aggregates where possible.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablekit.session import shuffle_partitions

MAX_OPEN_BUFFERS = 100_000

_ROWS_PER_BATCH = 10_000

KeyValuePairs = Iterator[tuple[Any, Any]]


@dataclass(frozen=True)
class Aggregator:
    """A custom aggregate whose result must not depend on input order or partitioning.

    ``zero()`` creates an empty buffer. ``add(buffer, values)`` adds a list of values, including
    nulls, and returns the updated buffer. ``merge`` combines two buffers, and ``finish`` converts
    the final buffer to a value of the SQL type ``result_type``.
    """

    zero: Callable[[], Any]
    add: Callable[[Any, list], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    result_type: str


def aggregate_by_key(
    df: DataFrame,
    key: str,
    value_col: Column | str,
    aggregator: Aggregator,
    name: str,
    max_open_buffers: int = MAX_OPEN_BUFFERS,
) -> DataFrame:
    """Aggregate ``value_col`` by a string or integer ``key`` into the column ``name``.

    Null keys form their own group. Struct values are passed to the aggregator as dictionaries.
    """
    partial = _partial_aggregate(
        df.select(key, value_col), aggregator, max_open_buffers
    )
    return _merge_buffers(
        partial, aggregator, aggregator.finish, aggregator.result_type
    ).toDF(key, name)


def aggregate_all(
    df: DataFrame, value_col: Column | str, aggregator: Aggregator, name: str
) -> DataFrame:
    """Return the global aggregate as a single row, or ``finish(zero())`` for empty input.

    Buffers are merged in two stages so that no single task receives all of them.
    """
    num_groups = math.isqrt(shuffle_partitions(df.sparkSession))
    partial = _partial_aggregate(
        df.select(F.spark_partition_id() % num_groups, value_col), aggregator, math.inf
    )
    merged = _merge_buffers(partial, aggregator, pickle.dumps, "binary").select("item")
    null_row = df.sparkSession.range(0, 1, 1, 1).select(F.lit(None))
    buffers = merged.union(null_row).select(F.lit(0).alias("key"), "item")
    result = _merge_buffers(
        buffers, aggregator, aggregator.finish, aggregator.result_type
    )
    return result.select(F.col("item").alias(name))


def _partial_aggregate(
    pairs: DataFrame, aggregator: Aggregator, max_open_buffers: float
) -> DataFrame:
    """Aggregate each partition's key-value pairs into pickled per-key buffers."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> KeyValuePairs:
        buffers = {}
        for batch in batches:
            values_by_key = defaultdict(list)
            for key, value in zip(*batch.to_pydict().values()):
                values_by_key[key].append(value)
            for key, values in values_by_key.items():
                buffer = buffers[key] if key in buffers else aggregator.zero()
                buffers[key] = aggregator.add(buffer, values)
            if len(buffers) >= max_open_buffers:
                yield from _serialize_buffers(buffers.items())
                buffers = {}
        yield from _serialize_buffers(buffers.items())

    return _map_partition_pairs(
        pairs.toDF("key", "item"), aggregate_partition, "binary"
    )


def _merge_buffers(
    partial: DataFrame,
    aggregator: Aggregator,
    finish: Callable[[Any], Any],
    item_type: str,
) -> DataFrame:
    """Merge each key's pickled buffers, using the empty buffer if the key has only nulls."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> KeyValuePairs:
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        for key, group in groupby(pairs, key=itemgetter(0)):
            buffers = (
                pickle.loads(buffer) for _, buffer in group if buffer is not None
            )
            yield key, finish(
                reduce(aggregator.merge, buffers, next(buffers, aggregator.zero()))
            )

    return _map_partition_pairs(
        partial.repartition("key").sortWithinPartitions("key"),
        merge_partition,
        item_type,
    )


def _serialize_buffers(buffers: Iterable[tuple[Any, Any]]) -> KeyValuePairs:
    return ((key, pickle.dumps(buffer)) for key, buffer in buffers)


def _map_partition_pairs(
    pairs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], KeyValuePairs],
    item_type: str,
) -> DataFrame:
    """Apply ``func`` to each partition and return the pairs it yields as ``key`` and ``item``."""
    schema = StructType.fromDDL(f"key {dict(pairs.dtypes)['key']}, item {item_type}")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(batches)
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return pairs.mapInArrow(process_partition, schema)
