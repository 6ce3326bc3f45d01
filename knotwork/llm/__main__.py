"""Run a corpus job from the command line: `python -m knotwork.llm JOB SOURCE [--set NAME=VALUE ...]`."""

from knotwork.__main__ import main
from knotwork.jobs import discover_jobs
from knotwork.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
