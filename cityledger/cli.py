"""Run a job from the command line with ``python -m cityledger`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from cityledger.jobs import get_all_jobs


def _get_job_defaults(job_func: Callable) -> dict[str, Any]:
    """Return the default values of the job-specific parameters."""
    parameters = list(inspect.signature(job_func).parameters.values())[2:]
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.name != "out_dir"
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    if isinstance(default, bool):
        kwargs = {"action": "store_true"}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "*", "type": type(default[0])}
    else:
        kwargs = {"type": type(default)}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cityledger", description="Incident, map and transfer analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_func in sorted(jobs.items()):
        description = inspect.getdoc(job_func).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data",
            required=True,
            nargs="+",
            metavar="FOLDER",
            help="folders that hold the input datasets",
        )
        if "out_dir" in inspect.signature(job_func).parameters:
            subparser.add_argument(
                "--out",
                required=True,
                metavar="FOLDER",
                help="where the job keeps what it stores",
            )
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            help="overwrite this Parquet folder with the result",
        )
        for option in _get_job_defaults(job_func).items():
            _add_option(subparser, *option)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Parse the arguments and run the selected job. ``jobs`` defaults to all registered jobs."""
    jobs = jobs or get_all_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("cityledger").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"cityledger {args.job}").getOrCreate()
    output_kwargs = {"out_dir": args.out} if "out" in args else {}
    job_kwargs = {
        name: getattr(args, name) for name in _get_job_defaults(jobs[args.job])
    }
    result_df = jobs[args.job](spark, args.data, **output_kwargs, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result, mode="overwrite")
    else:
        result_df.show()
