"""Tests for working folders, persisted data and table updates."""

import os
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tablekit.jobs.logins import publish_zone_report
from tablekit.jobs.words import merge_word_counts
from tablekit.session import default_settings
from tablekit.sources.snapshots import SnapshotTable
from tablekit.sources.tables import SCHEMAS
from tablekit.storage import (
    CHECKPOINT_SETTING,
    scratch_folder,
    shared_root,
    new_work_folder,
    write_parquet,
)
from tests.support import at, to_multiset, make_df, listed


def stub_session(master, settings):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_root_uses_configured_checkpoint_dir():
    cluster_session = stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert shared_root(cluster_session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(stub_session(master, {}))


def test_local_session_reuses_one_temp_folder():
    session = stub_session("local[2]", {})
    assert os.path.isdir(shared_root(session)) and shared_root(session) == shared_root(
        session
    )


def test_work_folders_are_unique_and_under_shared_root(spark):
    first = new_work_folder(spark, "test")
    second = new_work_folder(spark, "test")
    assert first != second and shared_root(spark) in first


def test_scratch_folder_is_deleted_on_failure_without_affecting_siblings(spark):
    sibling_folder = new_work_folder(spark, "test")
    write_parquet(spark.range(1), sibling_folder)
    with pytest.raises(KeyError), scratch_folder(spark, "test") as folder:
        write_parquet(spark.range(1), f"{folder}/rows")
        raise KeyError
    assert not os.path.exists(folder.removeprefix("file:"))
    assert spark.read.parquet(sibling_folder).count() == 1


def test_parquet_timestamps_have_min_max_statistics_for_data_skipping(spark, tmp_path):
    df = make_df(spark, [(at(1),), (at(2.000001),)], "t timestamp").coalesce(1)
    write_parquet(df, str(tmp_path / "rows"))
    (file,) = tmp_path.glob("rows/*.parquet")
    statistics = pq.read_metadata(file).row_group(0).column(0).statistics
    assert (statistics.min, statistics.max) == (at(1), at(2.000001))


def test_default_settings_respect_user_config_and_reset_on_exit(spark):
    defaults = {"spark.sql.shuffle.partitions": "3", "spark.tablekit.example": "on"}
    with default_settings(spark, defaults):
        assert [spark.conf.get(name) for name in defaults] == ["8", "on"]
    assert [spark.conf.get(name, None) for name in defaults] == ["8", None]


def test_failed_publish_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"), "id bigint")
    assert listed(table.read()) == []
    table.publish(spark.range(1), "first")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.publish(spark.range(9).selectExpr("1 div (8 - id) AS id"), "second")
    with pytest.raises(ValueError):
        table.publish(spark.range(2), "../elsewhere")
    assert table.labels() == ["first"] and listed(table.read()) == [(0,)]


def test_merge_is_idempotent_per_delivery_id(spark, tmp_path):
    def merge(counts, delivery_id):
        counts_df = make_df(spark, counts.items(), "word string, n long")
        return to_multiset(merge_word_counts(counts_df, str(tmp_path), delivery_id))

    merge({"old": 1, "both": 2}, "day-1")
    merged = merge({"both": 3, "new": 4}, "day-2")
    expected = [
        ("old", 1, 1, "kept"),
        ("both", 2, 5, "updated"),
        ("new", 0, 4, "inserted"),
    ]
    assert merged == to_multiset(expected)
    assert (
        merge({"both": 3, "new": 4}, "day-2")
        == merge({"old": 1, "both": 2}, "day-1")
        == merged
    )


def test_zone_report_rerun_overwrites_only_affected_dates(spark, tmp_path):
    ranges_df = make_df(
        spark, [(1, "10.0.0.0", "10.0.0.9", "lab")], SCHEMAS["ip_ranges"]
    )

    def publish(*timestamps):
        rows = [(index, 1, "10.0.0.1", ts) for index, ts in enumerate(timestamps)]
        return publish_zone_report(
            make_df(spark, rows, SCHEMAS["logins"]), ranges_df, str(tmp_path)
        )

    publish(at(-1), at(0))
    report_df = publish(at(0), at(1))
    assert to_multiset(report_df) == to_multiset(
        [(at(-1).date(), "lab", 1, 1), (at(0).date(), "lab", 2, 1)]
    )
