"""CLI entry point for `python -m landloom`."""

from landloom.cli import main

main()
