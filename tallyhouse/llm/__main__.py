"""Command-line entry point for the corpus jobs."""

from tallyhouse.cli import main
from tallyhouse.job_index import discover_jobs
from tallyhouse.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
