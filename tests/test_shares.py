"""Usage per machine and per owner on small hand-made inputs."""

from __future__ import annotations

import math

from loadprism.operators.shares import profiles_by_machine, profiles_by_owner
from loadprism.schema import METRICS

METRIC_TYPES = ", ".join(f"{m} double" for m in METRICS)


def test_profiles_by_machine(spark):
    rows = [(1, 10, 0, 5, 1.0), (1, 10, 0, 5, 1.0), (1, 10, 5, 9, None), (2, 10, 0, 5, 2.0), (1, 11, 0, 5, math.nan), (None, 12, 3, 3, 4.0)]
    trace = spark.createDataFrame(
        [(m, j, s, e, *[x] * len(METRICS)) for m, j, s, e, x in rows],
        f"machine_id long, job_id long, start_time long, end_time long, {METRIC_TYPES}",
    )
    clusters = spark.createDataFrame([(10, 0), (11, 0), (12, 3)], "job_id long, cluster_id int")
    found = {(r.machine_id, r.cluster_id): r for r in profiles_by_machine(trace, clusters).collect()}
    assert {k: (r.n_records, r.n_jobs, r.duration, r.record_share) for k, r in found.items()} == {
        (1, 0): (4, 2, 14.0, 0.8),
        (2, 0): (1, 1, 5.0, 0.2),
        (None, 3): (1, 1, 0.0, 1.0),
    }
    assert math.isnan(found[1, 0].cpu_mean) and found[2, 0].io_max == 2.0
    assert profiles_by_machine(trace.filter("false"), clusters).count() == 0


def test_profiles_by_owner(spark):
    profiles = spark.createDataFrame([(j, 1.0, *[float(j)] * len(METRICS)) for j in (1, 2, 3, 4)], f"job_id long, duration double, {METRIC_TYPES}")
    # Made-up users: job 1 passes from ann to bob, job 2 has two names at one time, job 3 names nobody.
    events = [(1, 5, "ann"), (1, 9, "bob"), (1, 12, None), (2, 7, "ann"), (2, 7, "bob"), (2, 7, "bob"), (3, 1, None), (4, 1, ""), (9, 1, "eve")]
    events = spark.createDataFrame(events, "job_id long, event_time long, user_name string")
    found = {r.user_name: (r.n_jobs, r.duration, r.cpu_mean) for r in profiles_by_owner(profiles, events).collect()}
    assert found == {"bob": (2, 2.0, 3.0), None: (1, 1.0, 3.0), "": (1, 1.0, 4.0)}
