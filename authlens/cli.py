"""The ``authlens`` CLI for running jobs and managing a store."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args, get_type_hints

from authlens.commands import COMMANDS
from authlens.jobs import get_all_jobs
from authlens.rules import Rule
from authlens.session import build_session

# (converter, metavar) for types that cannot be passed directly as an argparse ``type``.
_ARG_PARSERS = {
    datetime: (datetime.fromisoformat, "TIME"),
    Rule: (Rule.parse, "COUNT/SECONDS"),
    dict: (json.loads, "JSON"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", metavar="FOLDER", help="write the result to a new folder"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="or print this many"
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )

    parser = argparse.ArgumentParser(
        "authlens", description="Login-security analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (
        {command.__name__: command for command in COMMANDS} | get_all_jobs()
    ).items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=doc
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    job, output_path, num_rows = (args.pop(name) for name in ("job", "output", "show"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("authlens").setLevel(logging.INFO)

    spark = build_session(args.pop("master"), dict(args.pop("conf")))
    result_df = job(spark, **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        name, default = parameter.name, parameter.default
        option = f"--{name.replace('_', '-')}"
        arg_type = (get_args(hints[name]) or [hints[name]])[0]
        converter, metavar = _ARG_PARSERS.get(arg_type, (arg_type, None))
        if default is parameter.empty:
            parser.add_argument(name, type=converter)
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            help_text = None if default is None else f"default: {default}"
            parser.add_argument(
                option, type=converter, default=default, metavar=metavar, help=help_text
            )


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value
