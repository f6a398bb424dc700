"""Tests for the CLI. All users, messages and malformed lines are synthetic."""

import pytest

from tablekit.cli import build_parser, main
from tests.stream_support import Deliveries
from tests.support import at, to_multiset, listed


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args):
        output_path = str(tmp_path / "output")
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


@pytest.mark.parametrize("kind", ["query", "job", "stream"])
def test_help_includes_command_descriptions(capsys, kind):
    with pytest.raises(SystemExit):
        build_parser().parse_args([kind, "--help"])
    assert "Count" in capsys.readouterr().out


def test_named_query_accepts_parameters_as_options(run, odd_dir):
    result_df = run("query", "top_allowed_words", "--data-dir", odd_dir, "--limit", 1)
    assert listed(result_df.select("row_no", "word")) == [(1, "a")]


def test_select_users_runs_sql_statement(run, tmp_path):
    input_path = tmp_path / "users.json"
    input_path.write_text('{"name":"Ann","age":10}\n{"name":"Bo","age":30}')
    sql = "SELECT name_label(name) AS label FROM user WHERE age > 20"
    result_df = run("job", "select-users", "--path", input_path, "--statement", sql)
    assert listed(result_df) == [("Name:Bo",)]


def test_invalid_lines_are_quarantined(run, tmp_path):
    input_path = tmp_path / "users.json"
    input_path.write_text('{"name":"Ann"}\n{"age":"ten"}\n')
    result_df = run(
        "job",
        "quarantine-users",
        "--path",
        input_path,
        "--folder",
        tmp_path / "quarantine",
    )
    assert listed(result_df) == [('{"age":"ten"}', "bad_age")]


def test_write_only_job_runs_without_output_option(spark, tmp_path):
    source = tmp_path / "in.txt"
    target = tmp_path / "out"
    source.write_text("a\rb")
    main(f"job compact-text --source {source} --target {target} --max-files 1".split())
    assert [file.read_text() for file in target.glob("part-*")] == ["a\nb\n"]


def test_stream_accepts_topic_window_and_deny_list_options(run, tmp_path, odd_dir):
    topic = Deliveries(tmp_path)
    topic.add_payloads("always fine", second=7)
    result_df = run(
        *(
            "stream",
            "allowed-word-windows",
            "--folder",
            tmp_path / "job",
            "--topic",
            topic.folder,
        ),
        *("--deny-list", f"{odd_dir}/deny_words.parquet", "--window", 6, "--slide", 6),
        "--until-caught-up",
    )
    assert to_multiset(result_df) == to_multiset([(at(6), at(12), "fine", 1)])


def test_stream_compact_and_result_do_not_require_topic(run, tmp_path):
    topic = Deliveries(tmp_path)
    topic.add_payloads("4", "x")
    job_args = ("stream", "partition-totals", "--folder", str(tmp_path / "job"))
    main([*job_args, "--topic", str(topic.folder), "--until-caught-up"])
    main([*job_args, "--compact"])
    assert listed(run(*job_args, "--result")) == [(0, 2, 1, 4, 2)]
