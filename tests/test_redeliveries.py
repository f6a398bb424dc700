"""Tests for deduplicating batches too large for a single task. All messages are synthetic."""

import pytest
from pyspark.sql import functions as F

from tablekit.sources.tables import SCHEMAS
from tablekit.sources.topics import RECORD_SCHEMA
from tablekit.streaming import redeliveries
from tablekit.streaming.archive import TopicArchive
from tablekit.streaming.moderation import MessageScreening
from tests.stream_support import Deliveries, count_fetched_rows
from tests.support import at, to_multiset, make_df

# One pass each for the size check (a full scan of batches this small), offset blocks and rows.
PASSES = 3


@pytest.fixture(autouse=True)
def large_batches(monkeypatch):
    monkeypatch.setattr(redeliveries, "ONE_TASK_ROWS", 0)


def make_record(offset, payload="a"):
    return (0, offset, None, payload, None, at(offset))


def test_archive_scans_batch_once_for_blocks_and_once_for_rows(spark, tmp_path):
    job = TopicArchive(spark, str(tmp_path / "job"))
    topic = Deliveries(tmp_path)
    records = [
        make_record(0, None),
        make_record(63, ""),
        make_record(64),
        make_record(65),
    ]
    for batch in (records[:1], records[:3] * 2, records):
        topic.add(*batch)
        assert count_fetched_rows(job, topic.topic) <= PASSES * len(batch)
    assert to_multiset(job.result().drop("arrival_hour")) == to_multiset(records)
    remaining_tables = {table.name for table in tmp_path.glob("job/seen-working/*/*")}
    assert remaining_tables == {"delivered-2", "repeated-2"}


def test_screening_writes_both_outputs_in_one_pass(spark, tmp_path):
    entries = [(1, "spam", at(0), at(65)), (2, None, at(0), None)]
    load_calls = []

    def load_deny_list():
        load_calls.append(entries)
        return make_df(spark, entries, SCHEMAS["deny_words"])

    job = MessageScreening(spark, str(tmp_path / "job"), load_deny_list)
    topic = Deliveries(tmp_path)
    clean = [make_record(0, None), make_record(63, ""), make_record(65, "spam")]
    denied = [make_record(1, "spam"), make_record(64, " spam  a")]
    for batch in (clean[:1] + denied[:1], (clean + denied) * 2, denied):
        topic.add(*batch)
        assert count_fetched_rows(job, topic.topic) <= PASSES * len(batch)
    assert to_multiset(job.clean_records()) == to_multiset(clean)
    assert to_multiset(job.result().drop("denied_words", "n_hits")) == to_multiset(
        denied
    )
    assert len(load_calls) == 3


@pytest.mark.parametrize("with_sums", [False, True])
def test_edge_case_and_duplicate_records_set_each_bit_once(spark, tmp_path, with_sums):
    sums = {"n": F.count("*")} if with_sums else {}
    seen = redeliveries.SeenRecords(TopicArchive(spark, str(tmp_path)), **sums)
    null_time = (0, 2, None, None, None, None)
    null_keys = [(None, 1, None, "", None, at(1)), (0, None, None, "", None, at(1))]
    steps = [
        ([make_record(0), make_record(0)], [make_record(0)]),
        (
            [make_record(0), make_record(63), null_time, *null_keys],
            [make_record(63), null_time, *null_keys],
        ),
        ([make_record(0), make_record(63), null_time], []),
        ([], []),
        (
            [make_record(63), make_record(1), make_record(1), make_record(-1)],
            [make_record(1), make_record(-1)],
        ),
    ]
    for batch_id, (batch, expected) in enumerate(steps):
        deduplicated_df = seen.first_deliveries(
            make_df(spark, batch, RECORD_SCHEMA), batch_id
        )
        assert to_multiset(deduplicated_df) == to_multiset(expected)
    blocks = [
        (0, 0, 0b111 - 2**63, 63, at(63), 4),
        (0, -1, -(2**63), -1, at(-1), 1),
        (None, 0, 0b10, 1, at(1), 1),
        (0, None, None, None, at(1), 1),
    ]
    assert to_multiset(seen.blocks()) == to_multiset(
        block if with_sums else block[:-1] for block in blocks
    )
