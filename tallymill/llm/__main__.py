"""The corpus jobs as commands: `python -m tallymill.llm JOB ...`."""

import sys

from tallymill.catalog import discover_jobs
from tallymill.cli import main
from tallymill.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
