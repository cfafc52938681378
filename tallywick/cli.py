"""Command-line interface: `python -m tallywick JOB TABLES_DIR [options]`."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from typing import get_args, get_origin

from tallywick.plans.catalog import Job, all_jobs
from tallywick.session import build_session

_OPTION_TYPES = {int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    jobs = jobs or all_jobs()
    args = _parser(jobs).parse_args(argv)
    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result_df = job(build_session(), args.tables_dir, **options)
    if args.explain:
        result_df.explain("formatted")
    elif args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def _parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallywick", description="Run one analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument(
            "tables_dir", help="the folder with one <table>.parquet per table"
        )
        output_group = job_parser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        output_group.add_argument(
            "--explain", action="store_true", help="print the result's plan"
        )
        for option in _get_job_options(job):
            _add_option(job_parser, option)
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    if option.annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    is_list = get_origin(option.annotation) is Sequence
    value_type = get_args(option.annotation)[0] if is_list else option.annotation
    parser.add_argument(
        flag,
        type=_OPTION_TYPES.get(value_type, str),
        nargs="*" if is_list else None,
        default=option.default,
        help="default: %(default)s",
    )
