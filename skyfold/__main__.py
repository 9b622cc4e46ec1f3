"""Run one job from the command line.

    python -m skyfold <job> <data_dir> [--output PATH] [--show N]

``<job>`` is a function of :mod:`skyfold.jobs` (for example ``daily_summary`` or
``load_and_refresh``) and ``<data_dir>`` the folder holding ``<table>.parquet`` tables.
With ``--output`` the result is written there as Parquet; otherwise the first rows are
shown. Under ``spark-submit`` the cluster's settings apply; run directly, Spark starts
locally.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from skyfold import jobs
from skyfold.session import configure


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skyfold", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, a function of skyfold.jobs")
    parser.add_argument("data_dir", help="folder holding <table>.parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        parser.error(f"unknown job {args.job!r}")
    spark = configure(SparkSession.builder.appName(f"skyfold-{args.job}").getOrCreate())
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
