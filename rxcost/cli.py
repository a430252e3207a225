"""Run one job from the command line: ``python -m rxcost <job> <raw_dir> [--out PATH] [--show N]``.

Suitable for ``spark-submit``: the session comes from the submitting environment
(master, memory, ``spark.checkpoint.dir``), and the job's result is written as
Parquet to ``--out`` or shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rxcost.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rxcost", description="Run an rxcost job over a raw landing.")
    parser.add_argument("job", choices=sorted(JOBS), help="job to run")
    parser.add_argument("raw_dir", help="folder holding one <table>.parquet (or .csv) per raw table")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rxcost-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.raw_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
