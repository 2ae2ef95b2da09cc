"""Run one corpus job on a folder of Parquet tables, and store its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripflow.llm import queries
from tripflow.session import build_session

JOBS = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.personal_data,
    queries.exact_copies,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.nearest_embeddings,
    queries.source_mixture,
    queries.token_counts,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tripflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder with the tables"
        )
        subparser.add_argument(
            "--out",
            required=True,
            help="a new folder to write the result to, as Parquet",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
