"""Command-line entry point for the corpus jobs: ``python -m lotcast.llm JOB --data-dir FOLDER``."""

import sys

from lotcast.cli import main
from lotcast.llm.jobs import CORPUS_JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=CORPUS_JOBS))
