"""Golden and edge-case results of the rollups, classes and one-pass clustering.

All inputs are small usage lines made up for these tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loadprism.operators import clustering, prepare, rollups
from loadprism.plans.profiling import cluster, profile
from loadprism.schema import FEATURES, METRICS
from loadprism.sources.lines import line_rejections, parse_usage_lines

# A golden trace: column reordering, an empty field, extra columns, a short
# row, overlapping windows, and a record with no metrics and a negative duration.
GOLDEN = [
    "0,300,10,0,7,1,2,3,4,5,6,7,8,9,10",
    "0,300,20,0,7,1,1,1,1,1,1,1,1,1,1",
    "0,300,20,1,8,2,,2,2,2,2,2,2,2,2",
    "0,300,30,0,7,1,1,1,1,1,1,1,1,1,1",
    "300,600,30,0,7,1,1,1,1,1,1,1,1,1,1,9,9,9,9,9",
    "0,300,40,0,7,2,2,2,2,2,2,2,2,2,2",
    "0,300,40,1,8,2,2,2,2,2,2,2,2,2,2",
    "100,500,40,0,7,4",
    "600,500,50",
]


def lines_df(spark, values, file_name="/export/part-0.csv"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def records(spark, values):
    return parse_usage_lines(lines_df(spark, values)).drop("file_name", "line_no")


def as_map(df, key="job_id"):
    return {r[key]: r for r in df.collect()}


def test_golden_windows(spark):
    w = profile(records(spark, GOLDEN)).windows
    got = {(r.job_id, r.start_time, r.end_time): ([r[m] for m in METRICS], r.duration, r.window_class) for r in w.collect()}
    assert got == {
        ("10", 0, 300): ([1, 9, 2, 6, 3, 5, 4, 8, 7, 10], 300, 1),
        ("20", 0, 300): ([3, 3, 1, 3, 3, 3, 3, 3, 3, 3], 300, 2),
        ("30", 0, 300): ([1] * 10, 300, 1),
        ("30", 300, 600): ([1] * 10, 300, 1),
        ("40", 0, 300): ([4] * 10, 300, 2),
        ("40", 100, 500): ([4] + [0] * 9, 400, 1),
        ("50", 600, 500): ([0] * 10, -100, 1),
    }


def test_golden_jobs_and_classes(spark):
    p = profile(records(spark, GOLDEN))
    jobs = as_map(p.jobs)
    expect = {
        "10": (300, [1, 9, 2, 6, 3, 5, 4, 8, 7, 10], 1),
        "20": (300, [3, 3, 1, 3, 3, 3, 3, 3, 3, 3], 2),
        "30": (600, [2] * 10, 3),
        "40": (700, [8] + [4] * 9, 3),
        "50": (-100, [0] * 10, 1),
    }
    assert {j: (r.duration, [r[m] for m in METRICS], r.job_class) for j, r in jobs.items()} == expect
    assert sorted(tuple(r) for r in p.class_counts.collect()) == [(1, 2), (2, 1), (3, 2)]


def test_golden_assignment_with_given_seeds(spark):
    jobs = profile(records(spark, GOLDEN)).jobs
    by_id = as_map(jobs)
    seed_rows = [(cid, by_id[j]["job_id"], *[float(by_id[j][f]) for f in FEATURES]) for cid, j in [(0, "10"), (1, "30"), (2, "30")]]
    schema = "cluster_id int, job_id string, " + ", ".join(f"{f} double" for f in FEATURES)
    seeds = spark.createDataFrame(seed_rows, schema)
    assigned = clustering.assign_clusters(jobs, seeds)
    assert {r.job_id: r.cluster_id for r in assigned.collect()} == {"10": 0, "20": 0, "50": 0, "30": 1, "40": 1}
    cents = {(r.cluster_id, r.job_class): r for r in clustering.class_centroids(assigned).collect()}
    assert set(cents) == {(0, 1), (0, 2), (1, 3)}
    c = cents[(0, 1)]
    assert (c.n_jobs, c.duration, [c[m] for m in METRICS]) == (2, 100, [0.5, 4.5, 1, 3, 1.5, 2.5, 2, 4, 3.5, 5])
    c = cents[(1, 3)]
    assert (c.n_jobs, c.duration, [c[m] for m in METRICS]) == (2, 650, [5] + [3] * 9)
    sizes = {r.cluster_id: r.n_jobs for r in clustering.cluster_sizes(seeds, assigned).collect()}
    assert sizes == {0: 3, 1: 2, 2: 0}


def test_two_identical_lines_make_one_class_two_job(spark):
    jobs = as_map(profile(records(spark, [GOLDEN[1], GOLDEN[1]])).jobs)
    assert jobs["20"].job_class == 2 and jobs["20"].cpu_mean == 2.0 and jobs["20"].duration == 300


@pytest.mark.parametrize(
    "line,reason",
    [
        ("", "blank"),
        ("   ", "blank"),
        ("0,300", "too_few_fields"),
        ("start,end,job", "bad_start_time"),
        (",300,7", "bad_start_time"),
        ("1.0,300,7", "bad_start_time"),
        ("0, 300,7", "bad_end_time"),
        ("0,300,7,0,0,abc", "bad_metric"),
        ("0,300,7,0,0, ", "bad_metric"),
        ("0,300,7,0,0,1,2,3,4,5,6,7,8,9,inf", "bad_metric"),
    ],
)
def test_malformed_lines_are_rejected_and_fail_parsing(spark, line, reason):
    df = lines_df(spark, [GOLDEN[0], line])
    got = [(r.line_no, r.reason) for r in line_rejections(df).collect()]
    assert got == [(2, reason)]
    with pytest.raises(PySparkException):
        profile(parse_usage_lines(df).drop("file_name", "line_no")).jobs.collect()


def test_metric_forms_accepted(spark):
    line = "0,300,7,0,0,6.59e-05,1E5,.5,1.,NaN,-2,+3,,0,1"
    (r,) = parse_usage_lines(lines_df(spark, [line])).collect()
    assert r.cpu_mean == pytest.approx(6.59e-05) and r.mem_mean == 1e5 and r.mem_assigned == 0.5
    assert r.cache_unmapped == 1.0 and math.isnan(r.cache_total) and r.mem_max == -2 and r.io_mean == 3
    assert r.disk_space_mean == 0.0


def test_job_id_text_is_exact(spark):
    jobs = as_map(profile(records(spark, ["0,300,7", "0,300,07", "0,300,abc", "0,300,"])).jobs)
    assert set(jobs) == {"7", "07", "abc", ""}


def test_times_group_by_value(spark):
    jobs = as_map(profile(records(spark, ["0,300,7", "00,300,7"])).jobs)
    assert jobs["7"].job_class == 2


def test_nan_metric_job_goes_to_cluster_zero(spark):
    jobs = profile(records(spark, ["0,300,1,0,0,NaN", "0,300,2,0,0,1", "0,300,3,0,0,2"])).jobs
    seeds = clustering.seed_jobs(jobs.filter(F.col("job_id") != "1"), k=2)
    got = {r.job_id: (r.cluster_id, r.distance) for r in clustering.assign_clusters(jobs, seeds).collect()}
    assert got["1"] == (0, None)


def test_seed_class_breaks_the_tie(spark):
    jobs = profile(records(spark, ["0,300,1,0,0,1", "0,300,1,0,0,1"])).jobs  # class 2, cpu 2
    schema = "cluster_id int, job_id string, " + ", ".join(f"{f} double" for f in FEATURES)
    base = [300.0, 2.0] + [0.0] * 9
    seeds = spark.createDataFrame([(0, "a", *base, 1.0), (1, "b", *base, 2.0)], schema)
    (r,) = clustering.assign_clusters(jobs, seeds).collect()
    assert r.cluster_id == 1 and r.distance == 0.0


def test_fewer_jobs_than_k_all_become_seeds(spark):
    jobs = profile(records(spark, GOLDEN)).jobs
    seeds = clustering.seed_jobs(jobs, k=18)
    assert sorted(r.cluster_id for r in seeds.collect()) == [0, 1, 2, 3, 4]
    assert {r.job_id for r in seeds.collect()} == {"10", "20", "30", "40", "50"}


def test_empty_input_gives_empty_outputs(spark):
    p = profile(records(spark, []))
    c = cluster(p.jobs)
    assert p.windows.count() == 0 and p.jobs.count() == 0 and p.class_counts.count() == 0
    assert c.assignments.count() == 0 and c.class_centroids.count() == 0


def test_usage_in_seconds_truncates_toward_zero(spark):
    trace = spark.createDataFrame([(0, 1999, 5, None), (1999, 0, 5, 1.0)], "start_time bigint, end_time bigint, job_id bigint, cpu_mean double")
    for m in METRICS[1:]:
        trace = trace.withColumn(m, F.lit(None).cast("double"))
    got = sorted(r.duration for r in prepare.usage_in_seconds(trace, 1000).collect())
    assert got == [-1, 1]


def test_typed_records_fill_nulls_keep_nan(spark):
    trace = spark.createDataFrame(
        [(0, 300, 5, None, float("nan")), (0, 300, 5, 1.0, 1.0)],
        "start_time bigint, end_time bigint, job_id bigint, cpu_mean double, mem_mean double",
    )
    for m in METRICS:
        if m not in trace.columns:
            trace = trace.withColumn(m, F.lit(None).cast("double"))
    recs = prepare.usage_records(trace)
    assert [r.cpu_mean for r in recs.collect()] == [0.0, 1.0]
    (job,) = rollups.job_profiles(rollups.job_windows(recs)).collect()
    assert job.cpu_mean == 1.0 and math.isnan(job.mem_mean) and job.job_class == 2


def test_centroid_array_size_is_checked(spark):
    jobs = profile(records(spark, GOLDEN)).jobs
    seeds = clustering.seed_jobs(jobs, k=5)
    array = clustering.centroid_array(seeds, max_rows=3)
    with pytest.raises(Exception, match="too many to ship"):
        jobs.withColumn("_c", array).select(F.size("_c")).collect()
    assert clustering.assign_clusters(jobs, seeds).count() == 5


def test_many_seeds_split_over_several_arrays(spark, monkeypatch):
    lines = [f"0,{300 + 7 * i},{i},0,0,{i % 5},{(i * 3) % 7}" for i in range(30)]
    jobs = profile(records(spark, lines)).jobs
    seeds = clustering.seed_jobs(jobs, k=9)
    whole = {r.job_id: (r.cluster_id, r.distance) for r in clustering.assign_clusters(jobs, seeds).collect()}
    margins = sorted(tuple(r) for r in clustering.nearest_seed_margin(jobs, seeds).collect())
    pairs = sorted(tuple(r) for r in clustering.centroid_distances(jobs, seeds).collect())
    monkeypatch.setattr(clustering, "MAX_SEEDS", 4)
    split = {r.job_id: (r.cluster_id, r.distance) for r in clustering.assign_clusters(jobs, seeds, max_seeds=9).collect()}
    assert split == whole
    assert sorted(tuple(r) for r in clustering.nearest_seed_margin(jobs, seeds, max_seeds=9).collect()) == margins
    assert sorted(tuple(r) for r in clustering.centroid_distances(jobs, seeds, max_seeds=9).collect()) == pairs
    # Seeds beyond max_seeds are not dropped: the last array's size check fails.
    with pytest.raises(Exception, match="too many to ship"):
        clustering.assign_clusters(jobs, seeds, max_seeds=8).collect()
