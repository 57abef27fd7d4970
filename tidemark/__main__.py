"""Run one named job and write its result as Parquet.

Usage::

    spark-submit --py-files tidemark.zip -m tidemark JOB DATA_DIR OUTPUT_DIR
    python -m tidemark JOB DATA_DIR OUTPUT_DIR

``DATA_DIR`` holds ``archives.parquet``, ``universe_lines.parquet`` and
``exchange_info.parquet``; ``OUTPUT_DIR`` must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidemark.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name in dir(jobs)
                  if not name.startswith("_") and callable(getattr(jobs, name))
                  and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run a tidemark job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    result.write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
