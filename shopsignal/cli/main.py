"""Argument parsing and command dispatch."""

import logging
import signal
import sys
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence

from shopsignal.catalog import all_queries
from shopsignal.cli.commands import COMMANDS
from shopsignal.cli.options import OPTIONS, Job
from shopsignal.errors import JobError
from shopsignal.session import build_session, session_settings


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on `JobError`, 130 if interrupted."""
    options = build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:34}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopsignal").setLevel(logging.INFO)
    spark_conf = session_settings(options.format, options.s3_endpoint) | dict(
        options.conf
    )
    job = Job(build_session(f"shopsignal {options.command}", spark_conf), options)
    try:
        job.require_separate_locations()
        options.run(job)
    except JobError as error:
        print(f"shopsignal {options.command}: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        print(f"shopsignal {options.command}: stopped", file=sys.stderr)
        return 128 + signal.SIGINT
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shopsignal", description="Clickstream and purchase-intent jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, option_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            _to_kebab_case(handler.__name__),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in option_names:
            subparser.add_argument(f"--{_to_kebab_case(name)}", **OPTIONS[name])
        session_group = subparser.add_argument_group("session")
        session_group.add_argument(
            "--format",
            default="parquet",
            help="of the tables, e.g. delta (default: %(default)s)",
        )
        session_group.add_argument(
            "--s3-endpoint",
            metavar="URL",
            help="an S3-compatible store for s3a:// paths",
        )
        session_group.add_argument(
            "--conf", action="append", default=[], type=_setting, metavar="NAME=VALUE"
        )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value
