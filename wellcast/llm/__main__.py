"""CLI entry point for the corpus jobs: ``python -m wellcast.llm JOB --data-dir FOLDER``."""

from wellcast.cli import main
from wellcast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
