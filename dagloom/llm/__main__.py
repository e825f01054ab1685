"""CLI entry point for the corpus queries: ``python -m dagloom.llm COMMAND DATA_DIR [options]``."""

from dagloom.cli import main
from dagloom.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
