"""Forecast of CPU usage, cluster counts, run times over days and returning jobs."""

from __future__ import annotations

import hashlib
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadprism.operators.forecast import early_usage, forecast_job_cpu
from loadprism.operators.programs import duration_quantiles, run_duration_summaries
from loadprism.operators.quality import returning_jobs_by_day
from loadprism.operators.sweep import MEASURES, cluster_count_sweep
from loadprism.plans.profiling import profile_trace
from loadprism.schema import METRICS
from loadprism.sources.tables import read_task_usage

DAY = 86_400_000_000


def test_forecast_beats_the_median(spark, data_root):
    trace = read_task_usage(spark, f"{data_root}/sf0.01")
    rows = forecast_job_cpu(early_usage(trace)).collect()
    totals = {r.job_id: r.cpu_mean for r in profile_trace(trace).jobs.collect()}
    jobs = {r.job_id for r in early_usage(trace).collect()}
    tests = {j for j in jobs if hashlib.md5(f"42:{j}".encode()).hexdigest()[0] in "0123"}
    assert {r.job_id for r in rows} == tests and len(rows) >= 50
    assert all(r.actual_cpu == pytest.approx(totals[r.job_id]) and 0 < r.predicted_cpu < math.inf for r in rows)
    median = np.median([totals[j] for j in jobs - tests])
    error = np.mean([abs(math.log(r.predicted_cpu / r.actual_cpu)) for r in rows])
    assert error <= 0.85 * np.mean([abs(math.log(median / r.actual_cpu)) for r in rows])


def test_later_records_of_test_jobs_change_no_prediction(spark, data_root):
    trace = read_task_usage(spark, f"{data_root}/sf0.001")
    first = trace.groupBy("job_id").agg(F.min("start_time").alias("first"))
    is_test = F.md5(F.concat(F.lit("42:"), F.col("job_id"))).substr(1, 1).isin("0", "1", "2", "3")
    later = is_test & (F.col("start_time") >= F.col("first") + 300_000_000)
    changed = trace.join(first, "job_id").withColumn("cpu_mean", F.when(later, 9.0).otherwise(F.col("cpu_mean"))).drop("first")
    before, after = ({r.job_id: r.predicted_cpu for r in forecast_job_cpu(early_usage(t)).collect()} for t in (trace, changed))
    common = before.keys() & after.keys()
    assert common and all(before[j] == pytest.approx(after[j]) for j in common)
    assert forecast_job_cpu(early_usage(trace.filter("false"))).count() == 0


def test_cluster_count_sweep(spark, data_root):
    jobs = profile_trace(read_task_usage(spark, f"{data_root}/sf0.001")).jobs
    rows = [r for r in jobs.collect() if all(math.isfinite(r[m]) for m in MEASURES)]
    rows.sort(key=lambda r: (hashlib.md5(f"42:{r.job_id}".encode()).hexdigest(), r.job_id))
    x = np.log1p(np.maximum(np.array([[r[m] for m in MEASURES] for r in rows], float), 0))
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) == 0, 1, x.std(axis=0))
    expected = []
    for k in (3, 7, 10_000):
        centres, last = x[:k].copy(), None
        for _ in range(20):
            distances = ((x[:, None] - centres) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            if last is not None and (last == nearest).all():
                break
            last, used = nearest, centres.copy()
            for c in np.unique(nearest):
                centres[c] = x[nearest == c].mean(axis=0)
        del used
        sse = distances.min(axis=1).sum()
        expected.append((k, len(rows), len(set(nearest)), sse, 1 - sse / (x**2).sum()))
    found = [tuple(r) for r in cluster_count_sweep(jobs, (3, 7, 10_000)).collect()]
    assert all(f == pytest.approx(e, abs=1e-9) for f, e in zip(found, expected, strict=True))
    assert [tuple(r) for r in cluster_count_sweep(jobs.filter("false"), (3,)).collect()] == [(3, 0, 0, 0.0, None)]


def test_duration_quantiles(spark):
    draw = random.Random(12)
    metrics = ", ".join(f"{m} double" for m in METRICS)
    runs = [(job, draw.randrange(4), draw.randrange(5) * DAY + 1, draw.choice([5, draw.randrange(1, 10**6)])) for job in range(9_000)]
    runs += [(job, 9, DAY * draw.randrange(5), draw.randrange(1, 50)) for job in range(9_000, 9_099)]
    trace = spark.createDataFrame(
        [(j, s, s + d, *[0.0] * len(METRICS)) for j, _, s, d in runs], f"job_id long, start_time long, end_time long, {metrics}"
    )
    events = [(j, 0, f"program {p}") for j, p, _, _ in runs]
    events = spark.createDataFrame(events + events[:500] + [(1, 0, None)], "job_id long, event_time long, program string")
    ranges = [(0, 1), (2, 4), (0, 4), (7, 8)]
    found = duration_quantiles(run_duration_summaries(trace, events), ranges).collect()
    assert len(found) == 15
    for r in found:
        held = sorted(d for _, p, s, d in runs if f"program {p}" == r.program and r.first_day <= s // DAY <= r.last_day)
        assert r.n_runs == len(held)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, d in enumerate(held, 1) if d == value]
            assert ranks and min(abs(i - math.ceil(q * len(held))) for i in ranks) <= (0.01 * len(held) if len(held) >= 100 else 0)


def test_returning_jobs(spark):
    draw = random.Random(13)
    rows = [(draw.randrange(30), draw.choice([-1, 0, 1, 2, 6]) * DAY + draw.randrange(DAY)) for _ in range(90)] + [(99, 8 * DAY)]
    active = {}
    for job, start in rows:
        active.setdefault(start // DAY, set()).add(job)
    expected = [(a, b, len(active[a]), len(active[a] & active[b])) for a, b in combinations(sorted(active), 2)]
    trace = spark.createDataFrame(rows + rows[:20], "job_id long, start_time long")
    assert sorted(tuple(r) for r in returning_jobs_by_day(trace).collect()) == expected
    assert returning_jobs_by_day(trace.filter("false")).count() == 0
