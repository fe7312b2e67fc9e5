"""CLI entry point: ``python -m ringtally --help``."""

from ringtally.cli import main

main()
