"""CLI entry point for the corpus queries: `python -m landloom.llm COMMAND IN OUT`."""

from landloom.cli import main
from landloom.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
