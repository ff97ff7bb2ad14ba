"""``python -m tillhouse.llm``: list the corpus jobs, or run one over a folder of tables."""

from tillhouse.cli import run_jobs
from tillhouse.llm.jobs import JOBS

if __name__ == "__main__":
    run_jobs({job.__name__: job for job in JOBS}, "tillhouse.llm")
