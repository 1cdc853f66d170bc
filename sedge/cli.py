"""Command-line interface for running jobs. Options are generated from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from sedge.jobs import JOBS
from sedge.session import build_session
from sedge.streaming.feed import Feed
from sedge.workspace import Workspace

log = logging.getLogger(__name__)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sedge", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=job_doc.partition("\n")[0].replace("%", "%%"),
            description=job_doc,
        )
        _add_job_arguments(subparser, job)
        output_group = subparser.add_argument_group("output")
        output_group.add_argument(
            "--folder",
            help="where tables and files go; without it, a new folder for this run",
        )
        output_group.add_argument(
            "--schema",
            default="flood",
            help="the catalog schema of the tables in that folder",
        )
        output_group.add_argument(
            "--format", default="parquet", help="their format: parquet, orc or delta"
        )
        output_group.add_argument(
            "--save", metavar="TABLE", help="save the job's result under this name"
        )
        output_group.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="how many result rows to print",
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "feed":
            parser.add_argument(
                "--feed", required=True, help="the folder in which Parquet files arrive"
            )
            parser.add_argument(
                "--every", help='keep watching at this interval, such as "1 minute"'
            )
        elif name not in ("spark", "workspace"):
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=(
                    parameter.annotation
                    if parameter.annotation in (int, float)
                    else str
                ),
                nargs="+" if parameter.annotation == Sequence[str] else None,
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sedge").setLevel(logging.INFO)

    job = jobs[args.job]
    spark = SparkSession.getActiveSession() or build_session()
    if args.folder:
        workspace = Workspace(spark, args.folder, args.schema, args.format)
    else:
        workspace = Workspace.scratch(spark)
    log.info("tables and files go to %s", workspace.folder)
    job_args = vars(args) | {"spark": spark, "workspace": workspace}
    if "feed" in job_args:
        job_args["feed"] = Feed(args.feed, every=args.every)
    result_df = job(
        **{name: job_args[name] for name in inspect.signature(job).parameters}
    )
    if args.save:
        result_df = workspace.save(result_df, args.save)
    if args.show:
        result_df.show(args.show)
