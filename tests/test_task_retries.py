"""Tests that results stay correct when tasks fail mid-execution and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tablekit.operators.joins import salted_join
from tablekit.operators.ordering import with_row_number
from tablekit.sources.text import read_lines, unpack_files
from tests.support import to_multiset, listed


@pytest.fixture
def failing_once(spark):
    """Wrap a DataFrame so that each task's first attempt fails after emitting its rows."""
    retries = spark.sparkContext.accumulator(0)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failure made up for the test")
        retries.add(1)

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert retries.value > 0


def test_salted_join_does_not_drop_or_duplicate_rows(spark, no_broadcast, failing_once):
    left_df = spark.range(0, 6000, 1, 3).selectExpr("if(id % 2 = 0, 0, id) AS k")
    joined_df = salted_join(failing_once(left_df), spark.range(6000).toDF("k"), ["k"])
    assert to_multiset(failing_once(joined_df)) == to_multiset(left_df)


def test_row_numbers_have_no_gaps(spark, failing_once):
    numbered_df = with_row_number(
        failing_once(spark.range(0, 500, 1, 3)), [F.desc("id")]
    )
    assert listed(failing_once(numbered_df)) == [
        (500 - n, n) for n in reversed(range(500))
    ]


def test_unpack_files_produces_each_file_exactly_once(spark, tmp_path, failing_once):
    files_df = spark.range(0, 20, 1, 2).selectExpr(
        "id AS file_id", "string(id) AS content"
    )
    folder = str(tmp_path / "files")
    unpack_files(failing_once(files_df), folder)
    assert to_multiset(read_lines(spark, folder)) == to_multiset(
        files_df.select("content")
    )
