"""Input that must not be lost or accepted silently; all lines are made up for the test."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import PySparkException

from loadprism.operators.quality import missing_metric_counts
from loadprism.plans import batch
from loadprism.schema import METRICS
from loadprism.sources.lines import line_rejections, parse_usage_lines, read_usage_text
from loadprism.streaming import profiles

GOOD = "0,300,7,0,0,1"
USAGE = "start_time bigint, end_time bigint, job_id bigint, " + ", ".join(f"{m} double" for m in METRICS)


def test_every_matched_file_is_profiled(spark, scratch, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/part-00000").write_text(f"{GOOD}\n")
    (tmp_path / "in/usage.txt").write_text("0,300,8,0,0,1\n")
    with gzip.open(tmp_path / "in/more.csv.gz", "wt") as file:
        file.write("0,300,9,0,0,1\n")
    centroids = batch.profile_usage_files(spark, f"{scratch}/in/*", f"{scratch}/out", k=4100)
    assert sum(r.n_jobs for r in centroids.collect()) == 3


@pytest.mark.parametrize(
    "line,reason",
    [(f"{GOOD}\r", "bad_metric"), ("0,300,7,0,0,1,\r", "bad_metric"), ("12345678901234567890,300,7", "bad_start_time")],
)
def test_validator_and_parser_agree(spark, line, reason):
    lines = spark.createDataFrame([("a.csv", GOOD), ("a.csv", line)], "file_name string, value string")
    assert [(r.value, r.reason) for r in line_rejections(lines).collect()] == [(line, reason)]
    assert parse_usage_lines(lines, strict=False).count() == 1
    with pytest.raises(PySparkException, match="malformed"):
        parse_usage_lines(lines).select("job_id").collect()


def test_text_files_can_be_validated(spark, scratch, tmp_path):
    (tmp_path / "a.csv").write_text(f"{GOOD}\nx,1,2\n")
    assert [r.reason for r in line_rejections(read_usage_text(spark, f"{scratch}/*.csv")).collect()] == ["bad_start_time"]


def test_missing_metrics_of_an_empty_table(spark):
    rows = missing_metric_counts(spark.createDataFrame([], USAGE + ", cpi double, mai double, sampled_cpu double")).collect()
    assert rows and all(r.n_rows == r.n_null == 0 and r.null_share is None for r in rows)


def test_streams_keep_to_their_checkpoint(spark, scratch, tmp_path):
    (tmp_path / "landing").mkdir()
    schema = spark.createDataFrame([], USAGE).schema

    def stream():
        return profiles.read_usage_stream(spark, f"{scratch}/landing", schema)

    assert profiles.stream_class_counts(spark, stream(), f"{scratch}/state", f"{scratch}/first").count() == 0
    spark.createDataFrame([(0, 300, 7, *[1.0] * len(METRICS))], schema).write.mode("append").parquet(f"{scratch}/landing")
    assert profiles.stream_job_profiles(spark, stream(), f"{scratch}/state", f"{scratch}/first").count() == 1
    with pytest.raises(PySparkException, match="another checkpoint"):
        profiles.stream_job_profiles(spark, stream(), f"{scratch}/state", f"{scratch}/second")
