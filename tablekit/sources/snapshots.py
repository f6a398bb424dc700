"""Versioned Parquet tables, updated by publishing a new snapshot."""

import re

from pyspark.sql import DataFrame, SparkSession

from tablekit.storage import FileStore, write_parquet

_LABEL = re.compile(r"[\w.-]+")


class SnapshotTable:
    """A versioned table with one folder per snapshot. Concurrent writers are not supported.

    A failed update leaves the table unchanged, and earlier snapshots remain readable. Each
    snapshot has a label that jobs can use to detect updates that were already applied.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._store = FileStore(spark, folder)

    def labels(self) -> list[str]:
        """Return the labels of all snapshots, oldest first."""
        return [name.partition("-")[2] for name in self._store.names(self._folder)]

    def read(self) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame if none exists."""
        latest_paths = [
            f"{self._folder}/{name}" for name in self._store.names(self._folder)[-1:]
        ]
        return self._spark.read.schema(self._schema).parquet(*latest_paths)

    def publish(self, df: DataFrame, label: str) -> None:
        """Atomically publish ``df`` as the latest snapshot."""
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"a label takes letters, digits, '_', '.' and '-', unlike {label!r}"
            )
        snapshot_path = f"{self._folder}/{len(self.labels()):010d}-{label}"
        with self._store.publishing(snapshot_path) as staging_path:
            write_parquet(df, staging_path)
