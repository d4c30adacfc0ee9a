"""Run one loglens job from the command line.

    python -m loglens QUERY DATA_DIR [--out PATH] [--show N]

QUERY is a job name from ``loglens.jobs`` (``python -m loglens --list`` prints
them).  The result is written as Parquet to PATH when given, else its first N
rows are printed.  Session settings come from the usual ``spark-submit`` /
``spark-defaults.conf`` configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from loglens import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m loglens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder with crawl_log, log_archive, watchlist_csv")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.query not in job_names() or not args.data_dir:
        parser.error("give a job name (see --list) and a data folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"loglens-{args.query}").getOrCreate()
    result = getattr(jobs, args.query)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
