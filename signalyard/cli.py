"""Spark jobs for posts, logs, metrics, vehicle positions and traces."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Literal, get_args, get_origin

from signalyard.commands import COMMANDS
from signalyard.functions.geo import Box
from signalyard.session import build_session


def _box(text: str) -> Box:
    return Box(*map(float, text.split(",")))


_ARGUMENT_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    Box: _box,
}


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a CLI option for each parameter after the session. Sequence options are repeatable."""
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
            continue
        origin = get_origin(parameter.annotation)
        type_args = get_args(parameter.annotation)
        value_type = (
            str if origin is Literal else (type_args or [parameter.annotation])[0]
        )
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            type=_ARGUMENT_PARSERS.get(value_type, value_type),
            choices=type_args if origin is Literal else None,
            action="append" if origin is Sequence else "store",
            required=required,
            default=argparse.SUPPRESS,
            help=(
                None
                if required or not parameter.default
                else f"default: {parameter.default}"
            ),
        )


def build_parser(
    commands: Sequence[Callable] = COMMANDS,
    program: str = "signalyard",
    description: str = __doc__,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function in ``commands``."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command in commands:
        docstring = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the job selected by ``argv`` and wait for its streaming queries to terminate."""
    options = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("signalyard").setLevel(logging.INFO)
    command = options.pop("command")
    for query in command(build_session(), **options) or ():
        query.awaitTermination()
