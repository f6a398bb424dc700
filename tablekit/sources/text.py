"""Readers and writers for folders of UTF-8 text files with LF, CRLF or CR line endings."""

import io
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import nullcontext
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.aggregates import sum_or_zero
from tablekit.operators.batches import for_each_batch
from tablekit.operators.ordering import index_in_partition
from tablekit.session import default_settings
from tablekit.storage import FileStore

RANGE_BYTES = 32 * 1024 * 1024

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_READ_AHEAD_BYTES = 64 * 1024
# Target input size per task, including _OPEN_COST_BYTES for each file opened.
_TASK_BYTES = 256 * 1024 * 1024
_OPEN_COST_BYTES = 128 * 1024
_URI_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)"
)
_ARROW_SCHEMES = {"s3a": "s3"}
_COMPRESSED = r"\.(gz|bz2|zst)$"
_SMALL_FILE_SETTINGS = {
    # The default open cost of 4 MiB limits each task to a few dozen small files.
    "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
}

_Lines = tuple[np.ndarray, list[bytes]]


def read_lines(spark: SparkSession, folder: str, only_lf: bool = False) -> DataFrame:
    """Read all files under ``folder`` into a ``line`` column; large files are read in parallel.

    Includes hidden files (names starting with ``_`` or ``.``), which Spark's reader skips, but
    excludes marker files such as ``_SUCCESS``. With ``only_lf``, CR is not a line terminator.
    """
    separator = "\n" if only_lf else None
    lines_df = spark.read.text(
        folder, lineSep=separator, recursiveFileLookup=True
    ).toDF("line")
    hidden_files = FileStore(spark, folder).hidden_files(folder)
    if not hidden_files:
        return lines_df
    hidden_df = _read_ranges(
        _create_file_listing(spark, hidden_files), RANGE_BYTES, only_lf, decompress=True
    )
    has_bom = (F.col("byte_offset") == 0) & F.col("line").startswith(_BYTE_ORDER_MARK)
    return lines_df.union(hidden_df.select(F.substr("line", 1 + has_bom.cast("int"))))


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write the ``line`` column to a new folder, one file per partition, with LF line endings."""
    line = F.col("line")
    is_first_line = index_in_partition() == 0
    lines_df.select(
        F.when(is_first_line, escape_leading_bom(line)).otherwise(line)
    ).write.text(folder)


def escape_leading_bom(text: Column) -> Column:
    """Prepend a byte order mark to text starting with U+FEFF, since readers strip the first one."""
    escaped = F.concat(F.lit(_BYTE_ORDER_MARK), text)
    return F.when(text.startswith(_BYTE_ORDER_MARK), escaped).otherwise(text)


def compact_folder(
    spark: SparkSession, source: str, target: str, max_files: int
) -> None:
    """Compact all lines under ``source`` into at most ``max_files`` files, in no particular order.

    Reads on all cores, then repartitions round-robin. Coalescing would skew most of the data
    into one task, because Spark orders the largest files first. Each output file is written by
    a single task, so choose ``max_files`` based on the input size.
    """
    with default_settings(spark, _SMALL_FILE_SETTINGS):
        write_lines(read_lines(spark, source).repartition(max_files), target)


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content``, byte for byte, to ``<file_id>.txt`` in a new folder.

    Tasks write the files directly because Spark's text writer appends a newline to every row.
    """
    store = FileStore(files.sparkSession, folder)
    if store.exists(folder):
        raise FileExistsError(folder)
    store.make_folder(folder)
    contents_df = files.select(F.col("file_id").cast("bigint"), "content")
    for_each_batch(
        contents_df,
        _write_files,
        setting=store.qualified(folder),
        set_up=lambda uri: nullcontext(_resolve_uri(uri)),
    )


def read_lines_with_offsets(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return ``file_name``, ``byte_offset`` and ``line`` for a ``folder`` or a single file.

    Spark's text reader does not expose offsets, and computing them with a running sum would
    shuffle all the text. Instead, files are split into byte ranges and each task reads the lines
    that start in its ranges.
    """
    store = FileStore(spark, folder)
    base_uri = store.qualified(folder)
    if store.is_file(folder):
        base_uri = base_uri.rpartition("/")[0]
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    files = listing_df.select("path", "length")
    if hidden_files := store.hidden_files(folder):
        files = files.union(_create_file_listing(spark, hidden_files))
    file_name = F.substr("path", F.lit(len(base_uri) + 2)).alias("file_name")
    return _read_ranges(files, range_bytes).select(file_name, "byte_offset", "line")


def _create_file_listing(spark: SparkSession, sizes: Mapping[str, int]) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"path": list(sizes), "length": list(sizes.values())})
    )


def _read_ranges(
    files: DataFrame, range_bytes: int, only_lf: bool = False, decompress: bool = False
) -> DataFrame:
    """Return ``path``, ``byte_offset`` and ``line`` for files given by ``path`` and ``length``."""
    is_unsplittable = F.lit(decompress) & F.col("path").rlike(_COMPRESSED)
    max_start = F.when(is_unsplittable, 0).otherwise(F.col("length") - 1)
    start_offsets = F.explode(
        F.sequence(F.lit(0), max_start, F.lit(range_bytes))
    ).alias("start")
    ranges_df = files.filter("length > 0").select(
        "path", start_offsets, is_unsplittable.alias("whole")
    )
    (total_cost_bytes,) = files.agg(
        sum_or_zero(F.col("length") + _OPEN_COST_BYTES)
    ).collect()[0]
    num_partitions = max(
        total_cost_bytes // _TASK_BYTES,
        files.sparkSession.sparkContext.defaultParallelism,
    )

    def read_range(uri: str, start: int, is_compressed: bool) -> Iterator[_Lines]:
        file_system, path = _resolve_uri(uri)
        if is_compressed:
            with file_system.open_input_stream(path) as stream:
                yield from _iter_stream_lines(stream, range_bytes, only_lf)
        else:
            with file_system.open_input_file(path) as source:
                yield _read_lines_in_range(source, start, start + range_bytes, only_lf)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, *range_args in zip(*batch.to_pydict().values()):
                for offsets, lines in read_range(path, *range_args):
                    columns = [
                        pa.repeat(path, len(lines)),
                        offsets,
                        pa.array(lines, pa.binary()),
                    ]
                    yield pa.record_batch(
                        columns, names=["path", "byte_offset", "line"]
                    )

    terminators = F.lit("\n" if only_lf else "\r\n")
    return (
        ranges_df.repartition(num_partitions, "path", "start")
        .mapInArrow(read_partition, "path string, byte_offset bigint, line binary")
        .withColumn(
            "line",
            F.rtrim(F.make_valid_utf8(F.col("line").cast("string")), terminators),
        )
    )


def _write_files(files: pa.RecordBatch, folder: tuple[FileSystem, str]) -> None:
    file_system, root = folder
    # Write to a staging path and then rename, so a failed task never exposes a partial file.
    staging_path = f"{root}/_draft-{uuid.uuid4().hex}"
    for file_id, content in zip(*files.columns):
        with file_system.open_output_stream(staging_path) as target:
            target.write(content.as_buffer())
        file_system.move(staging_path, f"{root}/{file_id}.txt")


def _split_lines(data: bytes, only_lf: bool) -> list[bytes]:
    return io.BytesIO(data).readlines() if only_lf else data.splitlines(keepends=True)


def _offsets(base_offset: int, lines: list[bytes]) -> np.ndarray:
    return np.cumsum([base_offset, *map(len, lines)], dtype=np.int64)[:-1]


def _read_lines_in_range(
    source: pa.NativeFile, start: int, stop: int, only_lf: bool
) -> _Lines:
    """Return the offsets and bytes, including terminators, of the lines that start in a range."""
    base_offset = max(start - 1, 0)
    source.seek(base_offset)
    lines = _split_lines(source.read(stop - base_offset), only_lf)
    offsets = _offsets(base_offset, lines)
    if start:
        # The line containing the byte just before this range belongs to an earlier range.
        offsets, lines = offsets[1:], lines[1:]
    if lines:
        tail = [lines.pop()]
        terminators = b"\n" if only_lf else (b"\n", b"\r")
        while not tail[-1].endswith(terminators) and (
            block := source.read(_READ_AHEAD_BYTES)
        ):
            tail.append(_split_lines(block, only_lf)[0])
        lines.append(b"".join(tail))
    return offsets, lines


def _iter_stream_lines(
    stream: pa.NativeFile, block_bytes: int, only_lf: bool
) -> Iterator[_Lines]:
    """Yield the offsets and lines of an unsplittable file, one block at a time."""
    base_offset, remainder = 0, b""
    while block := stream.read(block_bytes):
        *lines, remainder = _split_lines(remainder + block, only_lf)
        yield _offsets(base_offset, lines), lines
        base_offset += sum(map(len, lines))
    if remainder:
        yield _offsets(base_offset, [remainder]), [remainder]


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow file system and path."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )
