"""Run a named corpus query over a directory of Parquet tables."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tablekit.llm import queries
from tablekit.session import build_session
from tablekit.storage import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query in the active Spark session, creating one if needed."""
    parser = ArgumentParser(prog="tablekit.llm", description=__doc__)
    commands = parser.add_subparsers(metavar="NAME", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            command = commands.add_parser(name, help=inspect.getdoc(query))
            command.set_defaults(run=query)
            command.add_argument("--data-dir", required=True)
            command.add_argument(
                "--output", help="new Parquet folder; without it, show some rows"
            )
    options = parser.parse_args(argv)
    result = options.run(
        SparkSession.getActiveSession() or build_session(), options.data_dir
    )
    if options.output:
        write_parquet(result, options.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
