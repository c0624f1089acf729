"""Command-line interface. Each job is a subcommand generated from its signature and docstring."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

import tallymill
from tallymill.catalog import BATCH_JOBS, STORED_JOBS
from tallymill.session import build_session
from tallymill.sources.files import read_tsv, stream_input, write_table
from tallymill.sources.output import RejectedInputError
from tallymill.sources.tables import SCHEMAS


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> int:
    """Run the job from `jobs` named in the arguments and return the exit code."""
    jobs = jobs or {**BATCH_JOBS, **STORED_JOBS}
    args = _build_parser(jobs).parse_args(argv)
    spark = build_session()
    try:
        if args.job in STORED_JOBS:
            result_df = _run_stored_job(spark, args)
        else:
            job = jobs[args.job]
            result_df = job(spark, **_get_job_kwargs(job, args))
    except RejectedInputError as error:
        print(error, file=sys.stderr)
        return 1
    if args.save:
        result_df = write_table(result_df, args.save, mode="errorifexists")
    result_df.show(args.show, truncate=60)
    return 0


def _run_stored_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_class = STORED_JOBS[args.job]
    job = job_class(spark, **_get_job_kwargs(job_class, args))
    input_dfs = [
        _open_input(spark, args, name, name in job.complete_inputs)
        for name in job.inputs
    ]
    if not args.every:
        return job.catch_up(*input_dfs)
    job.start(*input_dfs, every=args.every).awaitTermination()
    return job.read()


def _open_input(
    spark: SparkSession, args: argparse.Namespace, name: str, is_static: bool
) -> DataFrame:
    input_dir = getattr(args, name)
    is_parquet = args.parquet
    if not is_static:
        return stream_input(
            spark, name, input_dir, args.files_per_batch, is_parquet, args.max_age_days
        )
    if is_parquet:
        return spark.read.schema(SCHEMAS[name]).parquet(input_dir)
    return read_tsv(spark, input_dir, SCHEMAS[name])


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=tallymill.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        if name in STORED_JOBS:
            _add_input_arguments(subparser, job.inputs)
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="a new folder for the result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def _add_input_arguments(
    parser: argparse.ArgumentParser, input_names: Sequence[str]
) -> None:
    for name in input_names:
        parser.add_argument(name, help="the folder in which these files arrive")
    parser.add_argument(
        "--every", help='keep running, with a batch every "1 minute", say'
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    parser.add_argument(
        "--max-age-days",
        type=int,
        default=36_500,
        help="forget and skip files older than this",
    )
    parser.add_argument(
        "--parquet", action="store_true", help="the files are Parquet, not raw"
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _get_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.name == "output_dir":
        # Python callers can use the returned result, but on the CLI it would be lost on exit.
        parser.add_argument(
            flag, required=True, help="the folder for results and rejected rows"
        )
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        value_type = (get_args(annotation) or [annotation])[0]
        parser.add_argument(
            flag,
            type=json.loads if get_origin(value_type) is tuple else value_type,
            nargs="+" if get_origin(annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )
