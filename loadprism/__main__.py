"""Command line for the whole batch job, for ``spark-submit`` or ``python -m``.

    python -m loadprism files "/data/export/*/*.csv" /data/results/run-1 --k 18 --seed 42
    python -m loadprism table /data/trace/task_usage.parquet /data/results/tables-1
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from loadprism.plans.batch import profile_usage_files, profile_usage_table
from loadprism.schema import DEFAULT_K, DEFAULT_SEED


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loadprism", description="Profile, classify and cluster jobs of a usage trace.")
    sub = parser.add_subparsers(dest="command", required=True)
    files = sub.add_parser("files", help="headerless usage CSV files to five text outputs")
    files.add_argument("input_glob")
    files.add_argument("output_dir")
    table = sub.add_parser("table", help="typed trace (Parquet) to Parquet tables")
    table.add_argument("trace_path")
    table.add_argument("output_dir")
    for p in (files, table):
        p.add_argument("--k", type=int, default=DEFAULT_K)
        p.add_argument("--seed", type=int, default=DEFAULT_SEED)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("loadprism").getOrCreate()
    if args.command == "files":
        profile_usage_files(spark, args.input_glob, args.output_dir, args.k, args.seed)
    else:
        profile_usage_table(spark, spark.read.parquet(args.trace_path), args.output_dir, args.k, args.seed)


if __name__ == "__main__":
    main()
