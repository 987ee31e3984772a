"""CLI entry point for the corpus commands: ``python -m tallymill.llm --help``."""

import sys

from tallymill.cli import main
from tallymill.llm import commands

if __name__ == "__main__":
    sys.exit(main(areas=[commands]))
