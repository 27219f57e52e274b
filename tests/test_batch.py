"""The whole batch job over CSV files and over the typed trace."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from loadprism.operators import render
from loadprism.plans import entrypoints as q
from loadprism.plans.batch import profile_usage_files, profile_usage_table
from loadprism.plans.profiling import profile
from loadprism.sources.lines import parse_usage_lines, read_usage_text
from loadprism.sources.tables import read_task_usage
from tests.compare import assert_rows_match

# Made-up export files: two complete ones and an in-flight copy with a header.
FILES = {
    "a/usage-0.csv": ["0,300,10,0,7,1,2,3,4,5,6,7,8,9,10", "0,300,20,0,7,1,1,1,1,1,1,1,1,1,1", "0,300,20,1,8,2,,2,2,2,2,2,2,2,2"],
    "b/usage-1.csv": ["0,300,30,0,7,1,1,1,1,1,1,1,1,1,1", "300,600,30,0,7,1,1,1,1,1,1,1,1,1,1,9,9,9,9,9", "600,500,50"],
    "b/usage-1.csv.tmp": ["start,end,job", "0,300,30,0,7,1", "0,3", ""],
}


def write_files(root, files):
    for name, vals in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join(vals) + "\n")


def test_profile_usage_files_writes_five_outputs(spark, scratch):
    write_files(f"{scratch}/in", FILES)
    out = f"{scratch}/out"
    centroids = profile_usage_files(spark, f"{scratch}/in/*/*.csv", out, k=3)
    for name in ("job_windows", "job_profiles", "class_counts", "cluster_members", "class_centroids"):
        assert os.path.isdir(f"{out}/{name}"), name
    lines = read_usage_text(spark, f"{scratch}/in/*/*.csv")
    p = profile(parse_usage_lines(lines).drop("file_name"))
    got = sorted(r.value for r in spark.read.text(f"{out}/job_profiles").collect())
    assert got == sorted(r.value for r in render.job_profiles_text(p.jobs).collect())
    assert sorted(r.value for r in spark.read.text(f"{out}/class_counts").collect()) == ["(1.0,2)", "(2.0,1)", "(3.0,1)"]
    members = spark.read.text(f"{out}/cluster_members").collect()
    assert len(members) == 4
    assert sum(r.n_jobs for r in centroids.collect()) == 4
    with pytest.raises(FileExistsError):
        profile_usage_files(spark, f"{scratch}/in/*/*.csv", out, k=3)


def test_malformed_line_fails_before_writing(spark, scratch):
    write_files(f"{scratch}/in", {"x.csv": ["0,300,1,0,0,1", "0,300,1,0,0,abc"]})
    out = f"{scratch}/out"
    with pytest.raises(PySparkException):
        profile_usage_files(spark, f"{scratch}/in/*.csv", out)
    assert not os.path.exists(out)


def test_profile_usage_table_writes_tables(spark, data_root, scratch):
    sf = f"{data_root}/sf0.001"
    out = f"{scratch}/tables"
    result = profile_usage_table(spark, read_task_usage(spark, sf), out)
    assert_rows_match(spark.read.parquet(f"{out}/job_profiles").collect(), q.job_profiles(spark, sf).collect())
    assert_rows_match(spark.read.parquet(f"{out}/class_counts").collect(), q.class_counts(spark, sf).collect())
    assert_rows_match(
        spark.read.parquet(f"{out}/assignments").select("job_id", "job_class", "cluster_id", "distance").collect(),
        q.cluster_assignments(spark, sf).collect(),
    )
    assert any(d.startswith("cluster_id=") for d in os.listdir(f"{out}/assignments"))
    assert_rows_match(
        spark.read.parquet(f"{out}/class_centroids").select(*q.CENTROID_COLUMNS).collect(),
        q.class_centroids(spark, sf).collect(),
    )
    assert result.count() == q.job_profiles(spark, sf).count()
    with pytest.raises(FileExistsError):
        profile_usage_table(spark, read_task_usage(spark, sf), out)


def test_lenient_profiles_quarantine_rejected_lines(spark, scratch):
    from loadprism.plans.quarantine import lenient_line_profiles

    rows = [(name, i + 1, v) for name, vals in FILES.items() for i, v in enumerate(vals)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    jobs = {r.job_id: r for r in lenient_line_profiles(spark, lines, f"{scratch}/q").collect()}
    quarantined = sorted((r.file_name, r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/q").collect())
    assert quarantined == [
        ("b/usage-1.csv.tmp", 1, "bad_start_time"),
        ("b/usage-1.csv.tmp", 3, "too_few_fields"),
        ("b/usage-1.csv.tmp", 4, "blank"),
    ]
    # The in-flight copy's one valid line still counts, for job 30.
    assert set(jobs) == {"10", "20", "30", "50"}
    assert jobs["30"].job_class == 3


def test_output_writers_parquet_and_text(spark, data_root, scratch):
    from loadprism.plans.profiling import cluster, profile_trace
    from loadprism.sinks import outputs

    p = profile_trace(read_task_usage(spark, f"{data_root}/sf0.001"))
    c = cluster(p.jobs)
    outputs.write_job_windows(p.windows, f"{scratch}/w")
    outputs.write_jobs(p.jobs, f"{scratch}/j", "text")
    outputs.write_class_counts(p.class_counts, f"{scratch}/cc")
    outputs.write_cluster_members(c.assignments, f"{scratch}/m")
    outputs.write_class_centroids(c.class_centroids, f"{scratch}/c", "text")
    assert spark.read.parquet(f"{scratch}/w").count() == p.windows.count()
    assert spark.read.text(f"{scratch}/j").count() == p.jobs.count()
    assert spark.read.parquet(f"{scratch}/m").select("cluster_id").distinct().count() == c.assignments.select("cluster_id").distinct().count()
    assert spark.read.text(f"{scratch}/c").count() == c.class_centroids.select("cluster_id").distinct().count()
    with pytest.raises(ValueError):
        outputs.write_jobs(p.jobs, f"{scratch}/x", "csv")


def test_command_line_runs_both_jobs(spark, data_root, scratch):
    from loadprism.__main__ import main

    write_files(f"{scratch}/in", FILES)
    main(["files", f"{scratch}/in/*/*.csv", f"{scratch}/text", "--k", "2", "--seed", "7"])
    assert sorted(r.value for r in spark.read.text(f"{scratch}/text/class_counts").collect()) == ["(1.0,2)", "(2.0,1)", "(3.0,1)"]
    main(["table", f"{data_root}/sf0.001/task_usage.parquet", f"{scratch}/tables"])
    assert spark.read.parquet(f"{scratch}/tables/job_profiles").count() == q.job_profiles(spark, f"{data_root}/sf0.001").count()


def test_seconds_projection_with_a_divisor(spark, data_root):
    from loadprism.operators.prepare import usage_in_seconds

    trace = read_task_usage(spark, f"{data_root}/sf0.001")
    rows = usage_in_seconds(trace, 1_000_000).select("duration").collect()
    raw = trace.select((trace.end_time - trace.start_time).alias("d")).collect()
    assert sorted(r.duration for r in rows) == sorted(int(r.d / 1_000_000) for r in raw)


def test_empty_file_gives_five_empty_outputs(spark, scratch):
    write_files(f"{scratch}/in", {"empty.csv": []})
    with open(f"{scratch}/in/empty.csv", "w"):
        pass
    out = f"{scratch}/out"
    assert profile_usage_files(spark, f"{scratch}/in/*.csv", out).count() == 0
    for name in ("job_windows", "job_profiles", "class_counts", "cluster_members", "class_centroids"):
        assert spark.read.text(f"{out}/{name}").count() == 0, name
