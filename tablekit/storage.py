"""Working folders and materialized DataFrames on storage shared by all executors.

Everything is stored under ``spark.checkpoint.dir``, so intermediate results survive executor
loss. Results are read lazily from working folders, so those remain until the cluster's retention
policy expires them. Only scratch and temporary folders are deleted, by the code that created them.
"""

import atexit
import re
import shutil
import tempfile
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablekit.session import WRITE_SETTINGS, default_settings, is_local, java_class

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_HIDDEN = re.compile(r"\..*|_[^=]*", re.DOTALL)
# Marker, metadata and staging paths created by Spark, Hadoop and this library.
_MARKER = re.compile(
    r"_SUCCESS|_temporary|_(common_|spark_)?metadata|\..*\.crc|.*\._COPYING_|"
    r"\.spark-staging-.*|_draft-.*"
)


def shared_root(spark: SparkSession) -> str:
    """Return the shared storage root, falling back to a temporary folder in local mode only."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tablekit-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, fully qualified URI for a working folder under the shared root."""
    app_id = spark.sparkContext.applicationId
    folder = f"{shared_root(spark)}/tablekit-{app_id}/{purpose}-{uuid.uuid4().hex}"
    return FileStore(spark, folder).qualified(folder)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a working folder and delete it on exit."""
    folder = new_work_folder(spark, purpose)
    path = java_class(spark, "org.apache.hadoop.fs.Path")(folder)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def write_parquet(
    rows: DataFrame,
    folder: str,
    subfolder_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write a new Parquet table, optionally partitioned by the ``subfolder_by`` column."""
    with default_settings(rows.sparkSession, WRITE_SETTINGS):
        rows.write.options(**(options or {})).parquet(folder, partitionBy=subfolder_by)


def materialize_table(
    rows: DataFrame, folder: str, subfolder_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back.

    Each task writes its own files per partition, so a large partition is not shuffled to one task.
    """
    write_parquet(rows, folder, subfolder_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a working table, enabling downstream pruning and size estimates."""
    return materialize_table(rows, new_work_folder(rows.sparkSession, "copy"))


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, preserving partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory, spilling to disk as needed, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class FileStore:
    """A wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = java_class(spark, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._published: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, including scheme and authority."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file. The path must exist."""
        return self._files.getFileStatus(self._path(path)).isFile()

    def make_folder(self, folder: str) -> None:
        """Create ``folder`` and its parents if they do not exist."""
        self._files.mkdirs(self._path(folder))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, excluding marker and hidden files."""
        if not self.exists(folder):
            return []
        statuses = self._files.listStatus(self._path(folder))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def hidden_files(self, path: str) -> dict[str, int]:
        """Return a mapping of URI to size in bytes for the hidden data files under ``path``.

        Spark's readers skip names that start with ``_`` or ``.``. Marker files and uncommitted
        output are not data and are excluded. Globbing avoids inspecting visible files individually.
        """
        pending = [status for status in self._glob(path) if status.isFile()]
        level_glob = path.rstrip("/")
        while self._glob(f"{level_glob}/*"):
            pending += self._glob(f"{level_glob}/[_.]*")
            level_glob += "/*"
        parent_uri = self.qualified(path).rpartition("/")[0]
        sizes = {}
        while pending:
            status = pending.pop()
            uri = status.getPath().toString()
            segments = uri.split("/")[parent_uri.count("/") + 1 :]
            segments = segments[1:] or segments
            if any(map(_MARKER.fullmatch, segments)) or not any(
                map(_HIDDEN.fullmatch, segments)
            ):
                continue
            if status.isFile():
                sizes[uri] = status.getLen()
            else:
                pending += self._files.listStatus(status.getPath())
        return sizes

    def touch(self, folder: str) -> None:
        """Create ``folder`` if it is missing, and set its modification time to now."""
        self.make_folder(folder)
        self._files.setTimes(self._path(folder), round(time.time() * 1000), -1)

    def modified_at(self, path: str) -> float:
        """Return the modification time of ``path`` in epoch seconds, or 0 if it does not exist."""
        if not self.exists(path):
            return 0
        return self._files.getFileStatus(self._path(path)).getModificationTime() / 1000

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._files.mkdirs(self._path(target).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def publishing(self, target: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to ``target`` if the block succeeds.

        Readers therefore never see partial output. Like a streaming checkpoint, this
        requires a file system with atomic renames.
        """
        staging_path = f"{target.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        yield staging_path
        self.rename(staging_path, target)
        self._published.add(target)

    def retract(self, target: str) -> None:
        """Delete ``target`` if this instance published it; otherwise do nothing."""
        if target in self._published:
            self._files.delete(self._path(target), True)
            self._published.remove(target)

    def _glob(self, pattern: str) -> Sequence[Any]:
        return self._files.globStatus(self._path(pattern)) or []
