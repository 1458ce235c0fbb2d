"""Command-line entry point for the corpus queries: ``python -m rentlens.llm --help``."""

import sys

from rentlens.cli import main
from rentlens.llm import queries

if __name__ == "__main__":
    sys.exit(
        main(
            modules=[queries],
            about="Prepare a text corpus for training a language model.",
        )
    )
