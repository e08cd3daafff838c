"""Command-line interface: ``python -m stocklens JOB SOURCE [options]``.

Each job's options are generated from its keyword parameters, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Sequence
from datetime import date

from stocklens.jobs import Job, discover_jobs
from stocklens.session import build_session
from stocklens.sources.schemas import SchemaMismatch


def main(argv: Sequence[str] | None = None) -> int:
    jobs = discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stocklens").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), args.source, **_build_job_kwargs(job, args))
    except SchemaMismatch as exc:
        print(exc, file=sys.stderr)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show)
    return 0


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stocklens", description="Inventory analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="folder of input tables")
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="otherwise print this many rows",
        )
        type_hints = typing.get_type_hints(job)
        for option, default in _get_option_defaults(job).items():
            if dataclasses.is_dataclass(default):
                for field, value in dataclasses.asdict(default).items():
                    _add_option(subparser, field, type(value), value)
            elif option == "target":
                subparser.add_argument(
                    "--target",
                    required=True,
                    help="folder of the table that the job keeps",
                )
            else:
                _add_option(
                    subparser,
                    option,
                    type_hints[option],
                    date.today() if option == "as_of" else default,
                )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    value_type = next(iter(typing.get_args(annotation)), annotation)
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": date.fromisoformat if value_type is date else value_type,
            "nargs": "+" if isinstance(default, tuple) else None,
        }
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _get_option_defaults(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, object]:
    def resolve_option(option: str, default: object) -> object:
        if dataclasses.is_dataclass(default):
            return type(default)(
                **{field: getattr(args, field) for field in dataclasses.asdict(default)}
            )
        return getattr(args, option)

    return {
        option: resolve_option(option, default)
        for option, default in _get_option_defaults(job).items()
    }
