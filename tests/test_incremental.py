"""Incremental, resumable and streaming maintenance equals the one-shot reports."""

from __future__ import annotations

import datetime
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from loadprism.operators import quality
from loadprism.operators.prepare import usage_records
from loadprism.plans.profiling import line_records, profile
from loadprism.schema import DAY_MICROS, METRICS
from loadprism.sources.tables import read_task_usage
from loadprism.streaming import profiles as sp
from tests.compare import assert_rows_match

PROFILE_COLS = ["job_id", "duration", "cpu_mean", "cpu_max", "mem_mean", "mem_max", "mem_assigned",
                "cache_total", "cache_unmapped", "disk_space_mean", "io_mean", "io_max", "job_class"]


@pytest.fixture(scope="module")
def trace(spark, data_root):
    return read_task_usage(spark, f"{data_root}/sf0.001")


def _day(ts_col="ingest_ts"):
    return F.floor(F.unix_micros(ts_col) / F.lit(86_400_000_000))


def _lines(spark, files):
    rows = [(name, i + 1, v) for name, vals in files.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def _land_days(trace, landing, days):
    for d in days:
        lo = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=int(d))
        hi = lo + datetime.timedelta(days=1)
        trace.filter((F.col("ingest_ts") >= F.lit(lo)) & (F.col("ingest_ts") < F.lit(hi))).coalesce(1).write.parquet(f"{landing}/day={int(d)}")


def test_stream_cluster_load(spark, trace, scratch):
    days = sorted(r[0] for r in trace.select(_day()).distinct().collect())
    landing = f"{scratch}/landing"
    _land_days(trace, landing, days)
    result = sp.stream_cluster_load(spark, sp.read_usage_stream(spark, landing, trace.schema, files_per_batch=3), f"{scratch}/s", f"{scratch}/c")
    assert_rows_match(result.collect(), quality.cluster_load_by_window(trace).collect())


def test_stream_line_profiles_reads_only_csv_files(spark, scratch):
    landing = f"{scratch}/export"
    # Made-up export files, including an in-flight copy that must be ignored.
    files = {
        "p000/usage-0.csv": ["0,300,1,0,0,1", "0,300,1,0,0,2", "300,600,1,0,0,1"],
        "p000/usage-0.csv.tmp": ["start,end,job", "0,300,1,0,0,1", "0,3"],
        "p001/usage-1.csv": ["0,300,007,0,0,1", "0,300,7,0,0,1"],
    }
    for name, vals in files.items():
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join(vals) + "\n")
    result = sp.stream_line_profiles(spark, sp.read_line_stream(spark, landing), f"{scratch}/s", f"{scratch}/c")
    csv_only = _lines(spark, {k: v for k, v in files.items() if k.endswith(".csv")})
    expected = profile(line_records(csv_only).drop("file_name", "line_no")).jobs
    assert_rows_match(result.select(*PROFILE_COLS).collect(), expected.select(*PROFILE_COLS).collect())


def _usage(spark, rows):
    """Made-up records of (start, end, job, CPU)."""
    values = [(start, end, job, *[cpu] * len(METRICS)) for start, end, job, cpu in rows]
    return spark.createDataFrame(values, ", ".join(["start_time long, end_time long, job_id long", *[f"{m} double" for m in METRICS]]))


BATCHES = [
    [(0, 300, 1, 1.0), (0, 300, 2, 1.0), (300, 600, None, 1.0)],
    [(0, 300, 1, 2.0), (300, 600, 1, 1.0), (300, 600, None, 2.0), (DAY_MICROS, DAY_MICROS + 5, 2, 1.0)],
    [(0, 300, 1, 4.0), (0, 300, 3, 1.0), (-5, 300, 3, 1.0)],
    [(0, 300, 2, 8.0), (300, 600, 1, 1.0)],
]
