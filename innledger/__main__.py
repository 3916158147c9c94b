"""Run a job: ``python -m innledger JOB SOURCE [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from innledger.jobs import Job, discover_jobs
from innledger.session import build_session


def _add_job_subcommand(subparsers, name: str, job: Job) -> None:
    """Add a subcommand with one option per job parameter after ``spark`` and ``source``."""
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    parser.add_argument("source", help="the folder of the input tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        numeric_type = {"int": int, "float": float}.get(
            parameter.annotation.split(" | ")[0]
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=numeric_type or str,
            default=parameter.default,
            help="default: %(default)s",
        )
    parser.add_argument("--save", metavar="FOLDER", help="write the result as Parquet")
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and print or save its result."""
    parser = argparse.ArgumentParser(
        prog="innledger", description="Hotel operations on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        _add_job_subcommand(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    job, master, save, show = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    result = job(build_session(master), **options)
    if save:
        result.write.parquet(save)
    else:
        result.show(show, truncate=False)


if __name__ == "__main__":
    main()
