"""Tests for micro-batch sinks: replays, batch ID gaps, compaction and merge strategies."""

from datetime import timedelta

import pytest

from tablekit.streaming.sinks import (
    MergeSink,
    sum_by_key,
    keep_all,
    replace_groups,
    upsert,
)
from tests.support import to_multiset, make_df, listed

SCHEMA = "k int, v bigint"


def list_batch_folders(table_path):
    return {folder.name for folder in table_path.glob("batch*")}


def populate_sink(spark, folder, merge, batches, with_reader=False):
    sink = MergeSink(spark, str(folder), SCHEMA, merge, fan_in=2)
    if with_reader:
        sink.read()
    for batch_id, rows in enumerate(batches):
        assert sink.add(make_df(spark, rows, SCHEMA), batch_id)
        assert not sink.add(make_df(spark, [(9, 9)], SCHEMA), batch_id)
    return sink


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (keep_all, [(1, 5), (2, 1), (1, 7), (2, 3), (1, 2)]),
        (sum_by_key(["k"]), [(1, 14), (2, 4)]),
        (sum_by_key(["k"], highest=["v"]), [(1, 7), (2, 3)]),
        (upsert(["k"]), [(1, 2), (2, 3)]),
    ],
    ids=["keep_all", "sum", "highest", "upsert"],
)
def test_merge_results_are_correct_after_replays_and_compaction(
    spark, tmp_path, merge, expected
):
    batches = [[(1, 5), (2, 1)], [(1, 7)], [], [(2, 3)], [(1, 2)]]
    assert to_multiset(
        populate_sink(spark, tmp_path, merge, batches).read()
    ) == to_multiset(expected)


def test_replace_groups_overwrites_entire_group(spark, tmp_path):
    batches = [[(1, 1), (1, 2), (2, 1), (2, 2)], [(1, 3)], [(3, 1)]]
    sink = populate_sink(spark, tmp_path, replace_groups("k"), batches)
    assert to_multiset(sink.read()) == to_multiset([(1, 3), (2, 1), (2, 2), (3, 1)])


def test_reads_use_compacted_folders_and_support_any_batch_cutoff(spark, tmp_path):
    sink = populate_sink(
        spark,
        tmp_path,
        keep_all,
        [[(index, 1)] for index in range(10)],
        with_reader=True,
    )
    sink.compact()
    assert len({file.rpartition("/")[0] for file in sink.read().inputFiles()}) == 3
    for cutoff in (0, 3, 8, 9):
        assert sorted(k for k, _ in listed(sink.unmerged(cutoff))) == list(
            range(cutoff)
        )


def test_large_batch_ranges_require_explicit_compaction(spark, tmp_path):
    def list_compacted_ranges():
        return {
            folder.name.removeprefix("batches=")
            for folder in tmp_path.glob("batches=*")
        }

    sink = populate_sink(
        spark, tmp_path, sum_by_key(["k"]), [[(1, 2**index)] for index in range(17)]
    )
    auto_compacted_ranges = list_compacted_ranges()
    for _ in range(2):
        MergeSink(spark, str(tmp_path), SCHEMA, sum_by_key(["k"]), fan_in=2).compact()
    assert list_compacted_ranges() - auto_compacted_ranges == {"0-7", "8-15", "0-15"}
    sink.add(make_df(spark, [(1, 2**17)], SCHEMA), 17)
    assert listed(sink.read()) == [(1, 2**18 - 1)]


@pytest.mark.parametrize("batch_id", [0, 3])
def test_rejects_batches_from_different_checkpoint(spark, tmp_path, batch_id):
    sink = populate_sink(spark, tmp_path, keep_all, [[], []])
    with pytest.raises(RuntimeError, match="does not belong"):
        sink.add(make_df(spark, [], SCHEMA), batch_id)


def test_appended_batches_are_readable_as_parquet_before_compaction(spark, tmp_path):
    sink = MergeSink(spark, str(tmp_path), SCHEMA, subfolder_by="k")
    assert listed(sink.read()) == []
    for batch_id, rows in enumerate([[], [(1, 5), (2, 6)], [(1, 5)]]):
        assert sink.add(make_df(spark, rows, SCHEMA), batch_id)
        assert not sink.add(make_df(spark, rows, SCHEMA), batch_id)
    expected = to_multiset([(1, 5), (2, 6), (1, 5)])
    assert to_multiset(sink.read().select("k", "v")) == expected
    assert to_multiset(spark.read.parquet(str(tmp_path)).select("k", "v")) == expected


def test_failed_batch_write_exposes_no_partial_data(spark, tmp_path):
    sink = MergeSink(spark, str(tmp_path), "v bigint")
    sink.add(spark.range(1).toDF("v"), 0)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        sink.add(spark.range(9).selectExpr("1 div (8 - id) AS v"), 1)
    assert listed(sink.read()) == [(0,)]


def test_compaction_deletes_superseded_folders_and_preserves_rows(spark, tmp_path):
    sink = populate_sink(
        spark, tmp_path, keep_all, [[(index, 1)] for index in range(11)]
    )
    recent = {"batch=8", "batch=9", "batch=10"}
    assert list_batch_folders(tmp_path) == {
        "batches=0-3",
        "batches=4-7",
        "batches=8-9",
        *recent,
    }
    assert to_multiset(sink.read()) == to_multiset((index, 1) for index in range(11))
    with pytest.raises(RuntimeError, match="does not belong"):
        sink.add(make_df(spark, [], SCHEMA), 0)
    with pytest.raises(RuntimeError, match="cannot single out the batches"):
        sink.unmerged(before=3)
    with pytest.raises(Exception, match="CONFLICTING_PARTITION"):
        spark.read.parquet(str(tmp_path))


@pytest.mark.parametrize("lease", [timedelta(hours=1), timedelta(0)])
def test_retains_folders_until_reader_lease_expires(spark, tmp_path, lease):
    options = {"subfolder_by": "v", "fan_in": 2, "reader_lease": lease}
    sink = MergeSink(spark, str(tmp_path), SCHEMA, **options)
    sink.add(make_df(spark, [(0, 0)], SCHEMA), 0)
    snapshot_df = MergeSink(spark, str(tmp_path), SCHEMA, **options).read()
    for batch_id in range(1, 5):
        sink.add(make_df(spark, [(batch_id, batch_id % 2)], SCHEMA), batch_id)
    assert to_multiset(sink.read()) == to_multiset(
        (index, index % 2) for index in range(5)
    )
    if lease:
        assert listed(snapshot_df) == [(0, 0)]
    else:
        assert "batch=0" not in list_batch_folders(tmp_path)


def test_retains_folders_from_previous_run(spark, tmp_path):
    populate_sink(spark, tmp_path, keep_all, [[(0, 1)]])
    resumed_sink = MergeSink(spark, str(tmp_path), SCHEMA, fan_in=2)
    for batch_id in range(1, 5):
        resumed_sink.add(make_df(spark, [(batch_id, 1)], SCHEMA), batch_id)
    assert list_batch_folders(tmp_path) & {"batch=0", "batch=1"} == {"batch=0"}
    assert to_multiset(resumed_sink.read()) == to_multiset(
        (index, 1) for index in range(5)
    )
