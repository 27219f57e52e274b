"""Machine load at failures, and periods of reporting, against plain loops."""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from loadprism.operators.capacity import load_at_failures, machine_periods, reported_hours
from loadprism.streaming import profiles as streaming

TRACE = "machine_id long, job_id long, task_index long, start_time long, end_time long, cpu_mean double, mem_mean double"
SCHEMA = TRACE + ", source_file string, ingest_ts timestamp"


def _trace(spark, rows):
    now = datetime.datetime(2026, 10, 2)
    return spark.createDataFrame([(*r, f"file-{i}", now) for i, r in enumerate(rows)], SCHEMA).repartition(3)


def test_load_at_failures(spark):
    draw, period = random.Random(8), 10
    odd = [None, math.nan, math.inf, 0.5, 1.0, 2.0]
    rows = []
    for task in range(400):
        start = draw.randrange(-100, 300)
        lasts = draw.choice([draw.randrange(-2, 12), draw.randrange(12, 400)])
        rows.append((draw.randrange(5), draw.randrange(12), task, start, start + lasts, draw.choice(odd), draw.choice(odd)))
    failures = [(job, draw.randrange(-50, 320), "FAIL") for job in range(12) for _ in range(4)]
    events = spark.createDataFrame([*failures, *failures[:9], (1, 50, "FINISH")], "job_id long, event_time long, event_type string")

    def value(x):
        return x if x is not None and math.isfinite(x) else 0.0

    expected = []
    for job, at, _ in set(failures):
        shares = [(r, (min(r[4], at) - max(r[3], at - period)) / period) for r in rows if r[4] > r[3]]
        shares = [(r, share) for r, share in shares if share > 0]
        for machine in {r[0] for r, _ in shares if r[1] == job}:
            here = [(r, share) for r, share in shares if r[0] == machine]
            sums = [sum(value(r[k]) * share for r, share in part) for part in (here, [x for x in here if x[0][1] == job]) for k in (5, 6)]
            expected.append((job, at, machine, len({r[1] for r, _ in here}), *sums))
    found = sorted(tuple(r) for r in load_at_failures(_trace(spark, rows + rows[:60]), events, period).collect())
    assert [r[:4] for r in found] == [r[:4] for r in sorted(expected)]
    assert all(f == pytest.approx(e) for f, e in zip(found, sorted(expected), strict=True))
    assert load_at_failures(_trace(spark, rows).filter("false"), events, period).count() == 0


def _reports(silence: int):
    draw = random.Random(9)
    rows = []
    for task in range(500):
        start = draw.randrange(-3_000, 3_000)
        lasts = draw.choice([5, 5, 5, -1, 0, 200])
        rows.append((draw.randrange(20), 1, task, start, start + lasts, 1.0, 1.0))
    rows += [(50, 1, 0, 0, 5, 1.0, 1.0), (50, 1, 0, 5 + silence, 9 + silence, 1.0, 1.0)]  # exactly that silence
    rows += [(51, 1, 0, 0, 5, 1.0, 1.0), (51, 1, 0, 6 + silence, 9 + silence, 1.0, 1.0)]
    return rows + rows[:30]


def _periods(rows, silence):
    found = []
    for machine in {r[0] for r in rows}:
        current = None
        for start, end in sorted((r[3], r[4]) for r in rows if r[0] == machine and r[4] > r[3]):
            if current is None or start - current[2] > silence:
                current = [machine, start, end, 0]
                found.append(current)
            current[2], current[3] = max(current[2], end), current[3] + 1
    return sorted(map(tuple, found))


def test_machine_periods(spark):
    rows = _reports(40)
    found = machine_periods(reported_hours(_trace(spark, rows), 40), 40)
    assert sorted(tuple(r) for r in found.collect()) == _periods(rows, 40)


def test_stream_machine_periods_resume(spark, scratch):
    hour = 3_600_000_000
    rows = [(m, j, t, s * hour // 40, s * hour // 40 + (e - s) * hour // 40, c, x) for m, j, t, s, e, c, x in _reports(40)]
    trace, landing = _trace(spark, rows), f"{scratch}/landing"
    folders = f"{scratch}/state", f"{scratch}/checkpoint"
    for part in range(3):  # late records come last, and may join periods
        trace.filter(F.pmod(F.xxhash64("task_index"), F.lit(3)) == part).write.parquet(f"{landing}/part={part}")
        found = streaming.stream_machine_periods(spark, streaming.read_usage_stream(spark, landing, trace.schema, 4), *folders)
    assert sorted(tuple(r) for r in found.collect()) == _periods(rows, hour)
