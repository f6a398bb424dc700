"""Tests for replaying stored records through a streaming job. All messages are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablekit.sources.topics import RECORD_SCHEMA
from tablekit.storage import new_work_folder
from tablekit.streaming.job import StreamJob
from tablekit.streaming.replay import replay
from tests.support import at, make_df


class BatchRecorder(StreamJob):
    def __init__(self, spark, folder):
        super().__init__(spark, str(folder))
        self.offsets = []

    def write_batch(self, batch_df, batch_id):
        self.offsets.append(sorted(row.msg_offset for row in batch_df.collect()))

    def result(self):
        return self.offsets


def make_records_at(spark, seconds):
    records = [
        (0, offset, 1, "a", None, at(second)) for offset, second in enumerate(seconds)
    ]
    return make_df(spark, records, RECORD_SCHEMA)


@pytest.mark.parametrize("deliveries", [3, 11])
def test_batches_records_evenly_by_arrival_time(spark, tmp_path, deliveries):
    seconds = [*range(329, 0, -1), -(10**9)]
    batches = replay(
        make_records_at(spark, seconds), BatchRecorder(spark, tmp_path), deliveries
    )
    assert [offset for batch in reversed(batches) for offset in batch] == list(
        range(330)
    )
    assert all(abs(len(batch) - 330 / deliveries) <= 2 for batch in batches)


@pytest.mark.parametrize("seconds", [[5] * 99, [0] * 70 + list(range(1, 30))])
def test_splits_records_with_same_timestamp_across_batches(spark, tmp_path, seconds):
    batches = replay(make_records_at(spark, seconds), BatchRecorder(spark, tmp_path))
    assert batches == [list(range(start, start + 33)) for start in (0, 33, 66)]


def test_supports_custom_ordering(spark, tmp_path):
    job = BatchRecorder(spark, tmp_path)
    batches = replay(make_records_at(spark, [5] * 30), job, order=F.col("msg_offset"))
    assert len(batches) == 3 and sum(batches, []) == list(range(30))


def test_deletes_staged_records_after_replay(spark, tmp_path):
    assert replay(make_records_at(spark, [1]), BatchRecorder(spark, tmp_path)) == [[0]]
    work_root = Path(new_work_folder(spark, "probe").removeprefix("file:")).parent
    assert work_root.is_dir() and not list(work_root.glob("replay-*"))
