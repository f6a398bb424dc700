"""Command-line interface for named queries, batch jobs and streaming jobs."""

import inspect
import json
import pkgutil
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from importlib import import_module
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablekit import plans
from tablekit.functions.times import SlidingWindows
from tablekit.jobs import users, words
from tablekit.session import build_session
from tablekit.sources import json_lines, text
from tablekit.sources.database import Database
from tablekit.sources.topics import FolderTopic, KafkaTopic, Topic
from tablekit.storage import write_parquet
from tablekit.streaming import (
    archive,
    arrival_windows,
    event_windows,
    moderation,
    orders,
    sessions,
    word_state,
)
from tablekit.streaming.job import StreamJob

BATCH_JOBS = {
    "count-words": words.count_folder_words,
    "line-offsets": text.read_lines_with_offsets,
    "compact-text": text.compact_folder,
    "select-users": users.select_users,
    "infer-json-fields": json_lines.infer_folder_fields,
    "quarantine-users": users.quarantine_from_files,
    "append-users": users.append_users_to_folder,
    "scan-users": users.scan_users,
    "profile-id-ranges": users.profile_id_ranges,
    "insert-users": users.insert_users,
    "insert-missing-users": users.insert_missing_users,
}
STREAM_JOBS = {
    "running-word-count": word_state.RunningWordCount,
    "windowed-word-state": word_state.WindowedWordState,
    "word-state-history": word_state.WordStateHistory,
    "word-surges": word_state.WordSurges,
    "live-clock-word-counts": word_state.LiveClockWordCounts,
    "interval-word-counts": arrival_windows.IntervalWordCounts,
    "window-word-counts": arrival_windows.WindowWordCounts,
    "top-words": arrival_windows.TopWords,
    "event-time-word-counts": event_windows.EventTimeWordCounts,
    "closing-window-word-counts": event_windows.ClosingWindowWordCounts,
    "distinct-word-estimates": event_windows.DistinctWordEstimates,
    "allowed-word-windows": moderation.AllowedWordWindows,
    "message-screening": moderation.MessageScreening,
    "sender-scores": moderation.SenderScores,
    "user-sessions": sessions.UserSessions,
    "topic-archive": archive.TopicArchive,
    "order-balances": orders.OrderBalances,
    "order-counter": orders.OrderCounter,
    "order-ledger": orders.OrderLedger,
    "order-quarantine": orders.OrderQuarantine,
    "order-window-totals": orders.OrderWindowTotals,
    "partition-totals": orders.PartitionTotals,
    "user-order-totals": orders.UserOrderTotals,
}
_LIST_OPTIONS = {"load_deny_list": "--deny-list", "load_rules": "--rules"}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``tablekit.plans`` that return a DataFrame, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [import_module(module_info.name) for module_info in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser() -> ArgumentParser:
    """Build a parser with a subcommand per query and job, and an option per parameter."""
    parser = ArgumentParser(prog="tablekit", description=__doc__)
    subparsers = parser.add_subparsers(dest="kind", required=True)
    for kind, summary, targets in (
        (
            "query",
            "run a named query over a folder of Parquet tables",
            discover_queries(),
        ),
        ("job", "run a batch job on folders or a database", BATCH_JOBS),
        ("stream", "start or resume a streaming job", STREAM_JOBS),
    ):
        kind_parser = subparsers.add_parser(kind, help=summary)
        commands = kind_parser.add_subparsers(metavar="NAME", required=True)
        for name, target in targets.items():
            description = inspect.getdoc(target)
            command = commands.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            command.set_defaults(run=target)
            command.add_argument(
                "--output", help="new Parquet folder; without it, show some rows"
            )
            for parameter in _get_cli_parameters(target):
                _add_option(command, parameter)
            if kind == "stream":
                _add_stream_options(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    kwargs = {
        param.name: _resolve_argument(spark, options, param)
        for param in _get_cli_parameters(options.run)
    }
    result = options.run(spark, **kwargs)
    if options.kind == "stream":
        result = _run_stream(result, options)
    if result is None:
        return
    if options.output:
        write_parquet(result, options.output)
    else:
        result.show()


def _get_cli_parameters(target: Callable[..., Any]) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters
    return [
        parameter
        for name, parameter in parameters.items()
        if name not in ("spark", "action")
    ]


def _seconds(value: str) -> timedelta:
    return timedelta(seconds=float(value))


def _json_file(path: str) -> dict[str, str]:
    """Load settings from a JSON file, so that passwords don't appear in the process list."""
    return json.loads(Path(path).read_text())


def _add_option(command: ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    annotation = parameter.annotation
    default = parameter.default
    flag = f"--{name.replace('_', '-')}"
    if annotation is Database:
        command.add_argument("--jdbc-url", required=True)
        command.add_argument(
            "--jdbc-properties", type=_json_file, default={}, metavar="JSON_FILE"
        )
    elif annotation is SlidingWindows:
        command.add_argument(
            "--window", type=_seconds, default=default.length, metavar="SECONDS"
        )
        command.add_argument(
            "--slide", type=_seconds, default=default.slide, metavar="SECONDS"
        )
    elif annotation is timedelta:
        command.add_argument(flag, type=_seconds, default=default, metavar="SECONDS")
    elif annotation is bool:
        command.add_argument(flag, action=BooleanOptionalAction, default=default)
    elif name in _LIST_OPTIONS:
        command.add_argument(
            _LIST_OPTIONS[name], dest=name, required=True, metavar="PARQUET"
        )
    else:
        arg_type = str if annotation is str else int
        required = default is parameter.empty
        command.add_argument(flag, type=arg_type, default=default, required=required)


def _resolve_argument(
    spark: SparkSession, options: Namespace, parameter: inspect.Parameter
) -> Any:
    if parameter.annotation is Database:
        return Database(options.jdbc_url, options.jdbc_properties)
    if parameter.annotation is SlidingWindows:
        return SlidingWindows(options.window, options.slide)
    value = getattr(options, parameter.name)
    return (
        partial(spark.read.parquet, value) if parameter.name in _LIST_OPTIONS else value
    )


def _add_stream_options(command: ArgumentParser) -> None:
    mode = command.add_mutually_exclusive_group(required=True)
    mode.add_argument(
        "--topic", help="folder of Parquet records, or Kafka topic, to read"
    )
    mode.add_argument(
        "--result", action="store_true", help="only return the result so far"
    )
    mode.add_argument(
        "--compact", action="store_true", help="only compact the job's history"
    )
    command.add_argument(
        "--batch-limit", type=int, help="most Kafka records, or files, per batch"
    )
    command.add_argument(
        "--until-caught-up", action="store_true", help="stop after the backlog"
    )
    kafka = command.add_argument_group("Kafka")
    kafka.add_argument(
        "--brokers", help="bootstrap servers; without them, the topic is a folder"
    )
    kafka.add_argument("--group", help="consumer group")
    kafka.add_argument(
        "--starting-offsets", default="latest", help="where a new job starts"
    )
    kafka.add_argument(
        "--event-time-header", help="header that holds the sender's time"
    )
    kafka.add_argument(
        "--kafka-options", type=_json_file, default={}, metavar="JSON_FILE"
    )


def _run_stream(job: StreamJob, options: Namespace) -> DataFrame | None:
    if options.compact:
        job.compact()
        return None
    if options.topic:
        job.start(
            _build_topic(options), until_caught_up=options.until_caught_up
        ).awaitTermination()
    return job.result()


def _build_topic(options: Namespace) -> Topic:
    if options.brokers is None:
        return FolderTopic(options.topic, options.batch_limit)
    return KafkaTopic(
        options.brokers,
        options.topic,
        options.group,
        options.starting_offsets,
        max_records_per_batch=options.batch_limit,
        event_time_header=options.event_time_header,
        options=options.kafka_options,
    )
