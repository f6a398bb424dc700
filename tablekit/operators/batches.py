"""Apply Python functions to Arrow batches, for logic that Spark expressions do not support."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, Any], pa.RecordBatch],
    schema: str,
    setting: Any = None,
    set_up: Callable[[Any], AbstractContextManager] = nullcontext,
) -> DataFrame:
    """Transform each Arrow batch with ``func(batch, resource)``.

    ``setting`` is a read-only value broadcast to the executors. ``set_up(setting)`` is a context
    manager that yields the resource, such as a connection or compiled rules. It is entered once per
    partition and exited when the partition ends. Without ``set_up``, the resource is ``setting``
    itself. Only one batch is held in memory at a time.
    """
    broadcast_setting = df.sparkSession.sparkContext.broadcast(setting)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with set_up(broadcast_setting.value) as resource:
            for batch in batches:
                yield func(batch, resource)

    return df.mapInArrow(process_partition, schema)


def for_each_batch(
    df: DataFrame,
    action: Callable[[pa.RecordBatch, Any], object],
    setting: Any = None,
    set_up: Callable[[Any], AbstractContextManager] = nullcontext,
) -> None:
    """Run ``action(batch, resource)`` on the executors, for sinks that Spark cannot write to.

    The resource is created as in :func:`map_batches`. Failed tasks are retried, so ``action`` must
    be idempotent.
    """

    def apply_action(batch: pa.RecordBatch, resource: Any) -> pa.RecordBatch:
        action(batch, resource)
        return pa.record_batch({"done": [True]})

    map_batches(df, apply_action, "done boolean", setting, set_up).write.save(
        format="noop", mode="append"
    )
