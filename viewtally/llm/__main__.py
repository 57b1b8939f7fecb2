"""CLI entry point for the text operators: ``python -m viewtally.llm --help``."""

from viewtally.cli import main
from viewtally.jobs import find_jobs_in_modules
from viewtally.llm import queries

if __name__ == "__main__":
    main(jobs=find_jobs_in_modules([queries]))
