"""Run a warehouse job, or query the published tables with Spark SQL."""

import argparse
import inspect
import logging
import tomllib
import typing
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from logging.handlers import QueueHandler
from queue import SimpleQueue

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ingest import jobs as ingest_jobs
from tallyhouse.operators.sets import literal_rows
from tallyhouse.plans import jobs as build_jobs
from tallyhouse.quality import jobs as quality_jobs
from tallyhouse.revenue import jobs as revenue_jobs
from tallyhouse.session import create_session, scratch_scope
from tallyhouse.settings import Settings
from tallyhouse.sources.database import Database
from tallyhouse.sources.store import TableStore
from tallyhouse.spend import jobs as spend_jobs
from tallyhouse.streaming import jobs as streaming_jobs
from tallyhouse.supply import jobs as supply_jobs

type Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        build_jobs,
        ingest_jobs,
        streaming_jobs,
        supply_jobs,
        revenue_jobs,
        spend_jobs,
        quality_jobs,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code: 1 if errors were logged (partial failure) or ``--fail-on-rows`` fails."""
    args = _build_parser().parse_args(argv)
    spark = create_session(args.master)
    with _capture_logged_errors() as errors, scratch_scope():
        result = {"sql": _query, "unused_folders": _unused_folders}.get(
            args.command, _run
        )(spark, args)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=args.width)
        return int(not errors.empty() or args.fail_on_rows and not result.isEmpty())


@contextmanager
def _capture_logged_errors() -> Iterator[SimpleQueue]:
    """Configure console logging and yield a queue that collects logged errors."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("tallyhouse")
    error_handler = QueueHandler(SimpleQueue())
    logger.setLevel(logging.INFO)
    error_handler.setLevel(logging.ERROR)
    logger.addHandler(error_handler)
    try:
        yield error_handler.queue
    finally:
        logger.removeHandler(error_handler)


def _run(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    job = JOBS[given.command]
    settings = (
        Settings.from_toml(given.settings) if given.settings else Settings()
    ).at(given.now)
    job_kwargs = {
        param.name: getattr(given, param.name) for param in _get_job_parameters(job)
    }
    return job(
        spark,
        given.data_dir,
        store_dir=given.store_dir,
        settings=settings,
        **job_kwargs,
    )


def _query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    TableStore(spark, given.store_dir).register_views()
    return spark.sql(given.statement)


def _unused_folders(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    store = TableStore(spark, given.store_dir)
    unused = [
        (name, folder)
        for name in store.names()
        for folder in store.unused_folders(name)
    ]
    return literal_rows(spark, unused, "table_name string, folder string")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="where to run, unless spark-submit says so")
    common.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )
    common.add_argument(
        "--width",
        type=int,
        default=40,
        help="cut shown values to this length; 0 shows them whole",
    )
    common.add_argument(
        "--fail-on-rows",
        action="store_true",
        help="exit with 1 unless the result is empty",
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    sql_parser = subparsers.add_parser(
        "sql", parents=[common], help="Query the published tables by name."
    )
    sql_parser.add_argument("statement")
    folders_parser = subparsers.add_parser(
        "unused_folders",
        parents=[common],
        help="List the store's folders that can expire.",
    )
    for subparser in (sql_parser, folders_parser):
        subparser.add_argument(
            "--store-dir", required=True, help="the folder of the published tables"
        )
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, parents=[common], help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the landed tables"
        )
        subparser.add_argument(
            "--store-dir",
            help="the folder of the published tables; without one, nothing is kept",
        )
        subparser.add_argument("--settings", help="a TOML file of business constants")
        subparser.add_argument(
            "--now",
            type=_instant,
            default=datetime.now(UTC),
            help="run as of this ISO 8601 time",
        )
        for param in _get_job_parameters(job):
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_get_argument_kwargs(param)
            )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job-specific parameters: those between ``data_dir`` and the warehouse options."""
    return list(inspect.signature(job).parameters.values())[2:-1]


def _get_argument_kwargs(param: inspect.Parameter) -> dict[str, object]:
    if param.annotation is bool:
        return {"action": "store_true"}
    if param.annotation is Database:
        return {
            "type": _database,
            "required": True,
            "help": "a TOML file with the JDBC url and options",
        }
    if typing.get_origin(param.annotation) in (Sequence, Collection):
        return {"nargs": "+", "default": param.default}
    arg_type = next(iter(typing.get_args(param.annotation)), param.annotation)
    return {
        "type": {datetime: _instant, date: date.fromisoformat}.get(arg_type, arg_type),
        "default": param.default,
    }


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _database(path: str) -> Database:
    with open(path, "rb") as file:
        return Database(**tomllib.load(file))
