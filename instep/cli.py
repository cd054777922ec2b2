"""Command-line interface: run a built-in job, or send, serve and run requests.

Under ``spark-submit`` the commands use the session that it configures. Otherwise they start a local one.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from instep.errors import SyncError, explain
from instep.jobs.directory import discover_jobs
from instep.plans.journal import Journal
from instep.plans.request_json import request_from_json
from instep.plans.requests import Destination
from instep.routing import Routing, TableName
from instep.session import local_session
from instep.streaming.deliveries import Inbox
from instep.streaming.ordering import Subscription
from instep.streaming.requests import REQUEST_SCHEMA, send_requests, serve_requests
from instep.warehouse import Warehouse

log = logging.getLogger(__name__)


def list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:34} {_get_docstring_summary(job)}")


def run_job(options: argparse.Namespace) -> None:
    """Run a built-in job on a directory of Parquet tables, and show or write its result."""
    result_df = discover_jobs()[options.job](_get_spark_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def run_session(options: argparse.Namespace) -> None:
    """Run a file of requests until one fails. Rerunning with the same journal resumes at the failed request."""
    journal = _open_journal(options)
    spark = journal.warehouse.spark
    for outcome in journal.run_session(
        [
            request_from_json(spark, line)
            for line in _read_nonblank_lines(options.requests)
        ]
    ):
        if not outcome.succeeded:
            raise SyncError(outcome.message)
        print(outcome.message)


def send(options: argparse.Namespace) -> None:
    """Send a file of requests to an inbox, and print the last request number."""
    print(
        send_requests(
            _get_spark_session(),
            Inbox(options.inbox, REQUEST_SCHEMA),
            _read_nonblank_lines(options.requests),
            options.after,
        )
    )


def serve(options: argparse.Namespace) -> None:
    """Process requests from an inbox and record their outcomes in the journal."""
    journal = _open_journal(options)
    inbox = Inbox(options.inbox, REQUEST_SCHEMA)
    serve_requests(
        Subscription(inbox, options.checkpoint, options.every), journal
    ).awaitTermination()
    journal.rows.orderBy("request_no", ascending=False).show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("instep").setLevel(logging.INFO)
    try:
        options.command(options)
    except SyncError as error:
        parser.exit(1, f"{explain(error)}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "instep", description="Keep Spark tables in step with their sources."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
            parents=parents,
        )
        subparser.set_defaults(command=command)
        return subparser

    requests_parser, inbox_parser, destination_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    requests_parser.add_argument(
        "requests", type=Path, help="a file with one JSON request per line"
    )
    inbox_parser.add_argument(
        "inbox", help="the shared folder that requests are sent to"
    )
    destination_parser.add_argument(
        "--database", help="store all tables in this database, as <schema>__<table>"
    )
    destination_parser.add_argument(
        "--mapping",
        default="",
        help="or give schemas their databases: 'schema=database;...'",
    )
    destination_parser.add_argument("--location", help="the folder for new databases")
    destination_parser.add_argument(
        "--journal",
        type=TableName.parse,
        required=True,
        help="database.table for the answers",
    )

    add_command("jobs", list_jobs)
    run_parser = add_command("run", run_job)
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="one of those that 'jobs' lists",
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    add_command("session", run_session, requests_parser, destination_parser)
    send_parser = add_command("send", send, requests_parser, inbox_parser)
    send_parser.add_argument(
        "--after",
        type=int,
        required=True,
        help="the number of the last request sent, at first 0",
    )
    serve_parser = add_command("serve", serve, inbox_parser, destination_parser)
    serve_parser.add_argument(
        "checkpoint", help="a shared folder for the stream's progress"
    )
    serve_parser.add_argument(
        "--every",
        help="stay up and look this often, such as '1 minute'; else stop when caught up",
    )
    return parser


def _get_spark_session() -> SparkSession:
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return SparkSession.getActiveSession() or local_session()


def _open_journal(options: argparse.Namespace) -> Journal:
    spark = _get_spark_session()
    routing = Routing.from_settings(options.database, options.mapping)
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "This session has no metastore, so a later run will not know the tables that it makes."
        )
    return Journal(
        Destination(Warehouse(spark, options.location), routing), options.journal
    )


def _read_nonblank_lines(path: Path) -> list[str]:
    return [
        line for line in path.read_text(encoding="utf-8").split("\n") if line.strip()
    ]


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]
