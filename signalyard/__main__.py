"""CLI entry point: ``python -m signalyard --help``."""

from signalyard.cli import main

main()
