"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.job_index import JOBS
from tallyhouse.plans.warehouse import JobOptions
from tallyhouse.session import build_session
from tallyhouse.sources.jdbc import Database

JobRegistry = Mapping[str, Callable[..., DataFrame]]

_JOB_OPTIONS = ("warehouse_dir", "schema_prefix", "restart", "database", "out_dir")


def _build_parser(jobs: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("source_dir", help="the folder of Parquet extracts")
    run_parser.add_argument(
        "--warehouse-dir", help="where tables and stream checkpoints are kept"
    )
    run_parser.add_argument(
        "--schema-prefix", help="also publish tables as PREFIX_<layer>.<table>"
    )
    run_parser.add_argument(
        "--restart", action="store_true", help="begin a new load instead of resuming"
    )
    run_parser.add_argument(
        "--database", type=Database, metavar="JDBC_URL", help="where to transfer to"
    )
    run_parser.add_argument(
        "--out-dir", help="the new folder for a job that writes files of its own"
    )
    run_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--show", type=int, default=30, help="rows to print if there is no --output"
    )
    return parser


def _accepts_option(job: Callable[..., DataFrame], option: str) -> bool:
    parameters = inspect.signature(job).parameters
    return option in parameters or (
        "options" in parameters and option in JobOptions.__annotations__
    )


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        width = max(map(len, jobs))
        for name, job in jobs.items():
            print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    options = {name: value for name in _JOB_OPTIONS if (value := getattr(args, name))}
    for name in options:
        if not _accepts_option(job, name):
            parser.error(f"{args.job} takes no --{name.replace('_', '-')}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = job(build_session(f"tallyhouse {args.job}"), args.source_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
