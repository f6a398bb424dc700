"""Replay stored records through a streaming job, for backfills and recovery testing."""

import math
from collections.abc import Mapping
from itertools import zip_longest

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.literals import array_literal
from tablekit.sources.topics import RECORD_ID, FolderTopic, NamedTopics, Topic
from tablekit.storage import FileStore, scratch_folder, write_parquet
from tablekit.streaming.job import StreamJob

DELIVERIES = 3

_MIN_FILE_ROWS = 10_000
_SAMPLE_SIZE = 1000


class InjectedCrash(RuntimeError):
    """Simulated failure between writing a batch and committing it to the checkpoint."""


def replay(
    records: DataFrame | Mapping[str, DataFrame],
    job: StreamJob,
    max_batches: int = DELIVERIES,
    order: Column | None = None,
    crash_after_batch: int | None = None,
) -> DataFrame:
    """Stream stored records, optionally keyed by topic name, through ``job``; return its result.

    The records are split into up to ``max_batches`` batches of roughly equal size, ordered by
    arrival time (or the integer expression ``order``), then by partition and offset. Batches are
    moved to a topic folder one at a time and the job stops after each, so every subsequent run
    resumes from the checkpoint. If ``crash_after_batch`` is set, the job also fails once after
    writing that batch but before committing it to the checkpoint.
    """
    if order is None:
        order = F.unix_micros("arrived_at")
    tables = records if isinstance(records, Mapping) else {"only": records}
    with scratch_folder(job.spark, "replay") as folder:
        store = FileStore(job.spark, folder)
        topics = {name: FolderTopic(f"{folder}/topics/{name}") for name in tables}
        source = NamedTopics(topics) if isinstance(records, Mapping) else topics["only"]
        backlogs = []
        for name, df in tables.items():
            store.make_folder(topics[name].folder)
            backlog = f"{folder}/backlogs/{name}"
            _write_backlog(df.withColumn("_place", order), backlog, max_batches)
            sorted_paths = sorted(
                store.names(backlog), key=lambda path: int(path.partition("=")[2])
            )
            backlogs.append([f"{name}/{path}" for path in sorted_paths])
        for batch_id, batch_paths in enumerate(zip_longest(*backlogs)):
            for path in filter(None, batch_paths):
                store.rename(f"{folder}/backlogs/{path}", f"{folder}/topics/{path}")
            if batch_id == crash_after_batch:
                _run_and_crash(job, source)
            job.start(source, until_caught_up=True).awaitTermination()
    return job.result()


def _write_backlog(records: DataFrame, folder: str, max_batches: int) -> None:
    """Range-partition records into one subfolder per batch, with enough files to use all cores."""
    sort_cols = (
        F.coalesce(name, F.lit(0)).cast("bigint") for name in ("_place", *RECORD_ID)
    )
    sort_key = F.array(*sort_cols)
    sample_rows = (
        records.select(sort_key.alias("at"))
        .orderBy(F.xxhash64("at"))
        .take(_SAMPLE_SIZE)
    )
    if not sample_rows:
        return
    sample = sorted({tuple(row.at) for row in sample_rows})
    bounds = {
        sample[index * len(sample) // max_batches] for index in range(1, max_batches)
    }
    bound_checks = (
        sort_key >= array_literal(bound, "bigint") for bound in bounds - {sample[0]}
    )
    batch_index = sum((check.cast("int") for check in bound_checks), F.lit(0))
    n_tasks = max_batches * records.sparkSession.sparkContext.defaultParallelism
    options = {
        "maxRecordsPerFile": str(
            max(math.ceil(records.count() / n_tasks), _MIN_FILE_ROWS)
        ),
        # The files are read only once, so dictionary encoding would cost more than it saves.
        "parquet.enable.dictionary": "false",
    }
    batched_df = records.withColumn("delivery", batch_index).drop("_place")
    write_parquet(batched_df, folder, "delivery", options)


def _run_and_crash(job: StreamJob, topic: Topic) -> None:
    crashed_batch_ids: list[int] = []

    def inject_crash(batch_id: int) -> None:
        crashed_batch_ids.append(batch_id)
        raise InjectedCrash(f"recovery drill after batch {batch_id}")

    try:
        job.start(
            topic, until_caught_up=True, after_batch=inject_crash
        ).awaitTermination()
    except StreamingQueryException:
        if not crashed_batch_ids:
            raise
