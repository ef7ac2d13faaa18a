"""Run a built-in corpus job and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from yearbook.llm.jobs import JOBS
from yearbook.session import build_session
from yearbook.sinks.folders import save


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m yearbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("corpus", help="folder of the corpus tables")
        subparser.add_argument("output", help="folder to write the result to")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    save(
        options.job(SparkSession.getActiveSession() or build_session(), options.corpus),
        options.output,
    ).show()


if __name__ == "__main__":
    main()
