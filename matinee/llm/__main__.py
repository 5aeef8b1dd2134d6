"""Run one training-data job on a folder of corpus tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from matinee.llm.queries import JOBS
from matinee.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m matinee.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument(
        "tables", help="the folder of documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    jobs[args.job](spark or build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
