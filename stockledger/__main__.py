"""Run one job over a folder of raw tables: ``python -m stockledger JOB FOLDER [OUTPUT]``.

With OUTPUT the result is written there as Parquet (overwriting); without it,
the first rows are printed.  ``python -m stockledger --list`` names the jobs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from stockledger.jobs import catalog
from stockledger.session import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stockledger")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = catalog()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    spark = configure(SparkSession.builder.appName(f"stockledger-{args.job}").getOrCreate())
    df = jobs[args.job](spark, args.folder)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
