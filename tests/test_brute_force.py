"""Reports without reference SQL checked against brute-force Python versions."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from loadprism.operators import clustering, kmeans, quality, saved
from loadprism.plans import entrypoints as q
from loadprism.plans.profiling import profile_trace
from loadprism.schema import FEATURES
from loadprism.sources.centroid_text import parse_saved_centroids
from loadprism.sources.tables import read_table, read_task_usage


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def union_length(intervals):
    total, reach = 0, None
    for s, e in sorted(intervals):
        if reach is None or s > reach:
            total += e - s
            reach = e
        elif e > reach:
            total += e - reach
            reach = e
    return total


@pytest.mark.parametrize("bucket", [3_600_000_000, 7_000_001])
def test_job_span_report(spark, sf, bucket):
    trace = read_task_usage(spark, sf)
    got = {r.job_id: r for r in quality.job_span_report(trace, bucket_micros=bucket).collect()}
    windows = {}
    for r in trace.select("job_id", "start_time", "end_time").distinct().collect():
        if r.end_time > r.start_time:
            windows.setdefault(r.job_id, set()).add((r.start_time, r.end_time))
    assert set(got) == set(windows)
    for job, ws in windows.items():
        g = got[job]
        covered = union_length(ws)
        summed = sum(e - s for s, e in ws)
        span = max(e for _, e in ws) - min(s for s, _ in ws)
        assert (g.n_windows, g.summed_duration, g.covered_duration, g.span) == (len(ws), summed, covered, span)
        assert g.overlap == summed - covered and g.gap == span - covered


def test_job_span_report_hand_made(spark):
    # Made-up windows: nested, overlapping, touching and a zero-length one.
    rows = [(1, 0, 100), (1, 10, 20), (1, 50, 150), (1, 150, 200), (1, 300, 400), (1, 500, 500), (2, 5, 6)]
    trace = spark.createDataFrame(rows, "job_id bigint, start_time bigint, end_time bigint")
    got = {r.job_id: tuple(r)[1:] for r in quality.job_span_report(trace, bucket_micros=64).collect()}
    # n_windows, summed, covered, span, overlap, gap
    assert got[1] == (5, 100 + 10 + 100 + 50 + 100, 300, 400, 60, 100)
    assert got[2] == (1, 1, 1, 1, 0, 0)


def test_job_span_report_takes_windows_of_any_length(spark):
    last = 2**63 - 1
    trace = spark.createDataFrame([(1, 0, last), (1, 5, 9), (None, -7, 3)], "job_id bigint, start_time bigint, end_time bigint")
    got = {r.job_id: tuple(r)[1:] for r in quality.job_span_report(trace.filter("job_id is null or start_time = 0")).collect()}
    assert got == {1: (1, last, last, last, 0, 0), None: (1, 10, 10, 10, 0, 0)}


def test_approx_quantiles_are_real_durations_near_the_exact_rank(spark, sf):
    jobs = profile_trace(read_task_usage(spark, sf)).jobs
    got = {r.job_class: r for r in quality.approx_duration_quantiles_by_class(jobs).collect()}
    by_class = {}
    for r in jobs.select("job_class", "duration").collect():
        by_class.setdefault(r.job_class, []).append(r.duration)
    for cls, durations in by_class.items():
        d = sorted(durations)
        n = len(d)
        assert got[cls].n_jobs == n
        for qv, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cls][col]
            exact_rank = math.ceil(qv * n)
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks, (cls, col, v)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_jobs_within_five_percent(spark, sf):
    trace = read_task_usage(spark, sf)
    got = {r.day: r for r in quality.approx_distinct_jobs_per_day(trace).collect()}
    exact = {}
    counts = Counter()
    for r in trace.select("job_id", "start_time").collect():
        d = r.start_time // 86_400_000_000
        exact.setdefault(d, set()).add(r.job_id)
        counts[d] += 1
    assert set(got) == set(exact)
    for d, jobs in exact.items():
        assert got[d].n_records == counts[d]
        assert abs(got[d].approx_jobs - len(jobs)) <= 0.05 * len(jobs)


def _vectors(spark, sf):
    return parse_saved_centroids(read_table(spark, sf, "saved_centroid_lines"))


def test_assign_to_saved_centroids(spark, sf):
    vectors = _vectors(spark, sf)
    jobs = profile_trace(read_task_usage(spark, sf)).jobs
    got = {r.job_id: r for r in saved.assign_to_saved_centroids(jobs, vectors).collect()}
    latest = max(r.run for r in vectors.select("run").distinct().collect())
    cents = [r for r in vectors.collect() if r.run == latest]
    for j in jobs.collect():
        x = np.array([float(j[f]) for f in FEATURES])
        best = None
        for c in cents:
            y = np.array([float(c[f]) for f in FEATURES[:-1]] + [float("nan") if c.job_class is None else float(c.job_class)])
            d = math.sqrt(sum((a - b) * (a - b) for a, b in zip(x, y)))
            if math.isfinite(d):
                key = (d, c.cluster_id, c.job_class)
                best = key if best is None or key < best else best
        g = got[j.job_id]
        if best is None:
            assert (g.cluster_id, g.centroid_class, g.distance) == (0, None, None)
        else:
            assert (g.cluster_id, g.centroid_class) == (best[1], best[2])
            assert g.distance == pytest.approx(best[0], rel=1e-12)


def test_centroid_drift(spark, sf):
    vectors = _vectors(spark, sf).collect()
    runs = sorted({v.run for v in vectors})
    prev_of = {b: a for a, b in zip(runs, runs[1:])}
    by = {}
    for v in vectors:
        by.setdefault((v.run, v.cluster_id, v.job_class), []).append(v)
    expected = Counter()
    for (run, cid, cls), vs in by.items():
        if run not in prev_of:
            continue
        for v in vs:
            for w in by.get((prev_of[run], cid, cls), []):
                d = math.sqrt(sum((v[f] - w[f]) ** 2 for f in FEATURES[:-1]))
                expected[(run, prev_of[run], cid, cls, "nan" if math.isnan(d) else round(d, 6))] += 1
    got = Counter(
        (r.run, r.previous_run, r.cluster_id, r.job_class, "nan" if math.isnan(r.drift) else round(r.drift, 6))
        for r in saved.centroid_drift_between_runs(_vectors(spark, sf)).collect()
    )
    assert got == expected


def brute_kmeans(ids, x, seeds, max_passes=20):
    cent = x[seeds].copy()
    prev = None
    finite_rows = np.all(np.isfinite(x), axis=1)
    for p in range(1, max_passes + 1):
        with np.errstate(invalid="ignore", over="ignore"):
            d = np.sqrt(((x[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2))
        d[~np.isfinite(d)] = np.inf
        assign = np.where(np.isfinite(d).any(axis=1), d.argmin(axis=1), 0)
        used = cent.copy()
        for c in range(len(cent)):
            m = (assign == c) & finite_rows
            if m.any():
                cent[c] = x[m].mean(axis=0)
        if prev is not None and np.array_equal(prev, assign):
            return p, assign, cent, used
        prev = assign
    return max_passes, assign, cent, used


def test_kmeans_matches_brute_force(spark, data_root):
    sf = f"{data_root}/sf0.001"
    jobs = q.job_profiles(spark, sf)
    rows = jobs.collect()
    ids = [r.job_id for r in rows]
    x = np.array([[float(r[f]) for f in FEATURES] for r in rows])
    seed_ids = [r.job_id for r in clustering.seed_jobs(jobs).orderBy("cluster_id").collect()]
    index = {j: i for i, j in enumerate(ids)}
    passes, assign, cent, _ = brute_kmeans(ids, x, [index[s] for s in seed_ids])
    centroids, assignments = kmeans.kmeans(jobs)
    got = {r.job_id: r.cluster_id for r in assignments.collect()}
    assert got == {j: int(a) for j, a in zip(ids, assign)}
    crow = {r.cluster_id: r for r in centroids.collect()}
    assert {r.passes for r in crow.values()} == {passes}
    for c in range(len(seed_ids)):
        assert [crow[c][f] for f in FEATURES] == pytest.approx(list(cent[c]), rel=1e-9)
        assert crow[c].n_jobs == int((assign == c).sum())


def test_assign_to_saved_centroids_split_over_arrays(spark, sf, monkeypatch):
    vectors = _vectors(spark, sf)
    jobs = profile_trace(read_task_usage(spark, sf)).jobs
    whole = sorted(tuple(r) for r in saved.assign_to_saved_centroids(jobs, vectors).collect())
    monkeypatch.setattr(saved, "CLUSTERS_PER_ARRAY", 4)
    split = sorted(tuple(r) for r in saved.assign_to_saved_centroids(jobs, vectors).collect())
    assert split == whole
