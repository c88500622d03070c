"""Spark jobs that prepare a text corpus for training language models."""

from signalyard.cli import build_parser, main
from signalyard.llm.commands import COMMANDS

main(parser=build_parser(COMMANDS, "signalyard.llm", __doc__))
