"""Command-line interface for the corpus jobs: ``python -m stockwarden.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from stockwarden.llm import jobs
from stockwarden.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="stockwarden.llm", description="Training-data preparation on Spark."
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if (
            job.__module__ == jobs.__name__
            and "source_dir" in inspect.signature(job).parameters
        ):
            description = inspect.getdoc(job)
            command = commands.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            command.set_defaults(job=job)
            command.add_argument(
                "source_dir",
                help="holds documents.parquet, labels.parquet and pages.parquet",
            )
            command.add_argument("result_dir", help="a new folder")
    args = parser.parse_args(argv)
    args.job(create_session(), args.source_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
