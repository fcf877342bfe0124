"""Command line: ``python -m pitwall <query> --raw DIR [--lake DIR] [--seasons 2023,2024]``.

Runs one query (any function of ``pitwall.jobs``, such as ``build_lake``) and
shows its first rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pitwall import jobs
from pitwall.sources.lake import LAKE_DIR_SETTING


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                   and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)
    parser = argparse.ArgumentParser(prog="pitwall")
    parser.add_argument("query", choices=names)
    parser.add_argument("--raw", required=True, help="folder holding <table>.parquet raw tables")
    parser.add_argument("--lake", help="lake folder (default: under spark.checkpoint.dir)")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pitwall {args.query}").getOrCreate()
    if args.lake:
        spark.conf.set(LAKE_DIR_SETTING, args.lake)
    getattr(jobs, args.query)(spark, args.raw).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
