"""Entry point for `python -m starmart.llm`, which runs the CLI with the corpus jobs."""

from starmart.catalog import jobs_of
from starmart.cli import main

if __name__ == "__main__":
    main(jobs=jobs_of("llm"))
