"""Command-line interface for corpus jobs: `python -m tallywick.llm JOB TABLES_DIR [options]`."""

from tallywick.cli import main
from tallywick.llm import jobs
from tallywick.plans.catalog import jobs_in

if __name__ == "__main__":
    main(jobs=jobs_in(jobs))
