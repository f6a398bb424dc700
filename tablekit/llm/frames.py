"""Shared Spark helpers for corpus operators: chunked Arrow transforms and intermediate tables."""

import pickle
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablekit.functions.evaluation import pushdown_barrier
from tablekit.functions.offsets import offset_bit, offset_block
from tablekit.llm.arrays import slice_by_size
from tablekit.session import default_settings
from tablekit.storage import scratch_folder, materialize_table

# ``version`` is a hash of the text, which distinguishes rows with duplicate or null ids.
DOCUMENT_KEY = ("doc_id", "version")
DOCUMENT_KEY_SCHEMA = "doc_id bigint, version int"
# Bytes of text a task processes at a time, sized to keep its arrays in the CPU cache.
CHUNK_BYTES = 1 << 20
BATCH_SETTINGS = {
    # Limit the batch size, since sending a batch to Python creates several off-heap copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
}

ChunkFunction = Callable[[pa.RecordBatch, Any], Mapping[str, Any]]
Store = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    **BATCH_SETTINGS,
    # Each step is materialized to shared storage, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def document_key() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    text_hash = F.hash(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return [F.col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("version")]


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select the key columns and sanitized text of each document."""
    return documents.select(*document_key(), sanitize_text().alias("text"))


def key_columns(
    chunk: pa.RecordBatch, rows: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Return a :func:`select_key_and_text` chunk's key columns, optionally indexed by ``rows``."""
    return {
        name: chunk[name] if rows is None else chunk[name].take(rows)
        for name in DOCUMENT_KEY
    }


def join_on_document(
    left: DataFrame, right: DataFrame, how: str = "inner", *, once: bool = False
) -> DataFrame:
    """Perform a null-safe join on ``DOCUMENT_KEY``.

    If ``once`` is set, deduplicate the result by key, which needs no additional shuffle.
    """
    join_key = F.struct(*DOCUMENT_KEY).cast(f"struct<{DOCUMENT_KEY_SCHEMA}>")
    keyed_right = right.withColumn("_key", join_key).drop(*DOCUMENT_KEY)
    joined = left.withColumn("_key", join_key).join(keyed_right, "_key", how)
    return (joined.dropDuplicates(["_key"]) if once else joined).drop("_key")


def join_texts(targets: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` from :func:`select_key_and_text` onto ``targets``.

    ``targets`` must be a materialized table with one row per document. A bitmap filter on its keys
    drops most non-matching texts at scan time, so they are not shuffled.
    """

    def filter_by_key(chunk: pa.RecordBatch, keys: HashFilter) -> pa.RecordBatch:
        return chunk.filter(keys.may_hold(chunk["key"].to_numpy()))

    key = F.xxhash64(*DOCUMENT_KEY).alias("key")
    schema = f"{DOCUMENT_KEY_SCHEMA}, text string"
    candidates = map_chunks(
        texts.select("*", key),
        filter_by_key,
        schema,
        HashFilter.of(targets.select(key)),
    )
    return join_on_document(candidates, targets, once=True)


def nest_row(documents: DataFrame) -> DataFrame:
    """Select the document key and nest all columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*document_key(), F.struct("*").alias("row"))


def unnest_row(rows: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing same-named fields."""
    replaced = {name.lower() for name in extra_columns}
    retained = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in retained), *extra_columns
    )


def parse_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def typed_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns named in ``schema``, cast to its types."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def broadcast(rows: DataFrame, value: Any) -> Broadcast:
    """Broadcast a value of bounded size, compressed and serialized with its class definitions.

    A plain broadcast requires this library on every executor and is stored uncompressed on disk.
    """
    compressed = zlib.compress(cloudpickle.dumps(value), level=1)
    payload = _CallOnUnpickle(
        pickle.loads, _CallOnUnpickle(zlib.decompress, compressed)
    )
    return rows.sparkSession.sparkContext.broadcast(payload)


def map_chunks(
    rows: DataFrame,
    func: ChunkFunction,
    schema: str,
    setting: Any = None,
    *,
    sized_by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Transform each chunk with ``func(chunk, setting)``, which may return any number of rows.

    A chunk is a slice of consecutive rows with about ``chunk_bytes`` in the ``sized_by`` column.
    ``setting`` is broadcast, so the caller must bound its size.
    """
    map_batch = _make_chunk_mapper(rows, func, schema, setting, sized_by, chunk_bytes)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map_batch(batch)

    return rows.mapInArrow(map_partition, schema)


def with_text_fields(
    documents: DataFrame,
    func: ChunkFunction,
    schema: str,
    setting: Any = None,
    *,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the columns in ``schema``, computed by applying ``func`` to chunks of ``text``.

    Only the text column is sent to Python, and no shuffle is needed. See :func:`map_chunks`.
    """
    rows = documents.select(F.struct("*").alias("row"), sanitize_text().alias("text"))
    return with_fields(rows, func, schema, setting, chunk_bytes=chunk_bytes)


def with_fields(
    rows: DataFrame,
    func: ChunkFunction,
    schema: str,
    setting: Any = None,
    *,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flatten ``row`` and append the fields ``func`` derives from ``text`` and other columns."""
    map_batch = _make_chunk_mapper(rows, func, schema, setting, "text", chunk_bytes)

    @F.arrow_udf(schema)
    def fields_udf(inputs: pa.Array) -> pa.Array:
        batches = map_batch(pa.RecordBatch.from_struct_array(inputs))
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    fields = pushdown_barrier(fields_udf(F.struct(*rows.drop("row").columns))).alias(
        "fields"
    )
    enriched = rows.select("row", fields).select("row", "fields.*")
    return unnest_row(enriched, enriched.columns[1:])


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size."""
    output_schema = parse_arrow_schema(schema)

    def map_group(group: pa.Table) -> pa.Table:
        batch = pa.concat_batches(group.to_batches())
        return pa.Table.from_batches([typed_batch(func(batch), output_schema)])

    return rows.groupBy(*keys).applyInArrow(map_group, schema)


@contextmanager
def working_tables(rows: DataFrame, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame as a temporary table, deleted on exit.

    Tables are written to the session's shared folder, so they survive executor loss.
    """
    spark, table_ids = rows.sparkSession, count()
    with scratch_folder(spark, purpose) as folder, default_settings(
        spark, _STEP_SETTINGS
    ):
        yield lambda df: materialize_table(df, f"{folder}/{next(table_ids)}")


@dataclass(frozen=True)
class HashFilter:
    """A bitmap membership filter of at most 16 MiB, with false positives but no false negatives."""

    words: np.ndarray

    MAX_WORDS = 1 << 21

    @classmethod
    def of(cls, hashes: DataFrame) -> "HashFilter":
        """Build the filter from a DataFrame with one column of 64-bit hashes."""
        value = F.col(hashes.columns[0])
        num_words = min(1 << (4 * hashes.count()).bit_length(), cls.MAX_WORDS)
        word_index = offset_block(value).bitwiseAND(num_words - 1)
        index, bits = (
            hashes.groupBy(word_index)
            .agg(F.bit_or(offset_bit(value)))
            .toArrow()
            .columns
        )
        words = np.zeros(num_words, np.int64)
        words[index.to_numpy()] = bits.to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        return (
            self.words[(hashes >> 6) & (len(self.words) - 1)] >> (hashes & 63)
        ) & 1 == 1


@dataclass(frozen=True)
class _CallOnUnpickle:
    """Unpickles as ``function(argument)``."""

    function: Callable[[Any], Any]
    argument: Any

    def __reduce__(self) -> tuple:
        return self.function, (self.argument,)


def _make_chunk_mapper(
    rows: DataFrame,
    func: ChunkFunction,
    schema: str,
    setting: Any,
    sized_by: str,
    chunk_bytes: int,
) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    broadcast_setting = broadcast(rows, setting)
    output_schema = parse_arrow_schema(schema)

    def map_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slice_by_size(
            pc.binary_length(batch[sized_by]).to_numpy(), chunk_bytes
        ):
            yield typed_batch(
                func(batch[row_slice], broadcast_setting.value), output_schema
            )
        # Python workers are reused and would otherwise retain their peak memory in later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return map_batch
