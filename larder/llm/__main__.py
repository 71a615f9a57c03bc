"""CLI entry point for the corpus jobs: `python -m larder.llm <job> <folder> [options]`."""

from larder.cli import main
from larder.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
