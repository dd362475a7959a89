"""CLI entry point for the text jobs: ``python -m parapet.llm JOB --data FOLDER --save FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from parapet.llm.queries import JOBS
from parapet.session import build_session
from parapet.sources.tables import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    job_help = "\n".join(
        f"{name:26}{inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "parapet.llm", epilog=job_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing its start",
    )
    args = parser.parse_args(argv)
    result_df = jobs[args.job](
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.save:
        write_parquet(result_df, args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
