"""Command-line entry point for the corpus jobs."""

from riskloom import cli
from riskloom.llm import jobs

if __name__ == "__main__":
    cli.main(available=cli.discover_jobs([jobs]))
