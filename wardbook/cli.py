"""Command-line interface: ``wardbook list``, ``wardbook run JOB SETTINGS`` and ``wardbook query NAME DATA_DIR``."""

import argparse
import json
import logging
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardbook.catalog import all_jobs, all_queries
from wardbook.deployment import Deployment
from wardbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the subcommand. Exceptions propagate so that schedulers see a non-zero exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("wardbook").setLevel(logging.INFO)
    options.action(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardbook", description="Load, check and analyse property ads with Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="name all jobs and queries").set_defaults(
        action=_list_command
    )

    run_parser = subparsers.add_parser(
        "run", help="run a job on a deployment's tables and print its figures as JSON"
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "settings",
        metavar="SETTINGS",
        help="a TOML file that says where the tables are",
    )
    run_parser.set_defaults(action=_run_command)

    query_parser = subparsers.add_parser(
        "query", help="run a query over a folder of input tables, which it only reads"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("data_dir", metavar="DATA_DIR")
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    query_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show if there is no --output",
    )
    query_parser.set_defaults(action=_query_command)
    return parser


def _list_command(_: argparse.Namespace) -> None:
    for title, functions in (("Jobs", all_jobs()), ("Queries", all_queries())):
        summaries = [
            f"  {name:28}{function.__doc__.splitlines()[0]}"
            for name, function in functions.items()
        ]
        print("\n".join([title, *summaries]))


def _run_command(options: argparse.Namespace) -> None:
    deployment = Deployment.from_file(
        _get_or_create_session(options.job), options.settings
    )
    start = time.monotonic()
    metrics = all_jobs()[options.job](deployment)
    print(
        json.dumps(
            {
                "job": options.job,
                **metrics,
                "seconds": round(time.monotonic() - start, 1),
            },
            default=str,
        )
    )


def _query_command(options: argparse.Namespace) -> None:
    result_df = all_queries()[options.name](
        _get_or_create_session(options.name), options.data_dir
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.printSchema()
        result_df.show(options.rows, truncate=False)


def _get_or_create_session(name: str) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(f"wardbook {name}")
