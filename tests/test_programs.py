"""Peak load of machines, lost work and run changes of programs, on small hand-made inputs."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from loadprism.operators.capacity import machine_peak_load
from loadprism.operators.programs import lost_work_by_program, program_run_changes
from loadprism.schema import METRICS

OTHERS = [m for m in METRICS if m not in ("cpu_mean", "mem_mean")]
TRACE = "machine_id long, job_id long, task_index long, start_time long, end_time long, cpu_mean double, mem_mean double, "
TRACE += ", ".join(f"{m} double" for m in OTHERS) + ", source_file string, ingest_ts timestamp"
EVENTS = "job_id long, event_time long, event_type string, program string"


def _trace(spark, rows):
    """(machine, job, task, start, end, cpu, mem) rows, delivered by a file each."""
    now = datetime.datetime(2026, 10, 2)
    return spark.createDataFrame([(*r, *[0.0] * len(OTHERS), f"file-{i}", now) for i, r in enumerate(rows)], TRACE)


def test_machine_peak_load(spark):
    draw = random.Random(5)
    odd = [None, math.nan, math.inf]
    rows = []
    for task in range(300):
        start = draw.randrange(-40, 200)
        cpu, mem = (draw.choice([*odd, 0.25, 0.5, 1.0, 2.0]) for _ in range(2))
        rows.append((draw.randrange(4), 1, task, start, start + draw.randrange(-3, 60), cpu, mem))
    rows += rows[:50]  # delivered again
    rows.append((9, 1, 0, 5, 5, 1.0, 1.0))  # never active

    def load(x):
        return x if x is not None and math.isfinite(x) else 0.0

    expected = {}
    for machine in range(4):
        mine = [r for r in rows[:300] if r[0] == machine and r[4] > r[3]]
        moments = [(t, [r for r in mine if r[3] <= t < r[4]]) for t in sorted({r[3] for r in mine} | {r[4] for r in mine})]
        moments = [(t, active) for t, active in moments if active]
        most = max(len(active) for _, active in moments)
        expected[machine] = (
            most,
            min(t for t, active in moments if len(active) == most),
            max(sum(load(r[5]) for r in active) for _, active in moments),
            max(sum(load(r[6]) for r in active) for _, active in moments),
        )
    trace = _trace(spark, rows)
    for bucket in (7, 1000):
        assert {r[0]: tuple(r[1:]) for r in machine_peak_load(trace, bucket).collect()} == expected
    assert machine_peak_load(trace.filter("false")).count() == 0


def test_lost_work_by_program(spark):
    second = 1_000_000
    # Made-up events: job 1 fails at 10 s, then finishes at 20 s; job 2 is killed and
    # finishes at one moment; job 3 has no program, job 4 no events.
    events = [
        (1, 0, "SUBMIT", "old"), (1, 10 * second, "FAIL", "sort"), (1, 10 * second, "FAIL", "sort"), (1, 20 * second, "FINISH", None),
        (2, 5 * second, "KILL", "sort"), (2, 5 * second, "FINISH", "sort"), (3, 9 * second, "EVICT", None), (7, 1, "FAIL", "unused"),
    ]
    rows = [
        (1, 1, 0, 0, 5 * second, 1.0, 0.0), (1, 1, 0, 10 * second, 12 * second, 0.5, 0.0), (1, 1, 0, 11 * second, 13 * second, 2.0, 0.0),
        (1, 1, 0, 21 * second, 22 * second, 1.0, 0.0), (1, 2, 0, 0, 4 * second, 1.0, 0.0), (1, 3, 0, 0, second, math.nan, 0.0),
        (1, 3, 0, 3 * second, 3 * second, 1.0, 0.0), (1, 4, 0, 0, second, None, 0.0),
    ]
    found = lost_work_by_program(_trace(spark, rows), spark.createDataFrame(events, EVENTS))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {"sort": (5, 2, 15.0, 6.0, 0.4), None: (3, 2, 0.0, 0.0, None)}
    assert found.columns == ["program", "n_records", "n_lost", "cpu_seconds", "lost_cpu_seconds", "lost_share"]
    assert lost_work_by_program(_trace(spark, rows).filter("false"), spark.createDataFrame(events, EVENTS)).count() == 0


def test_program_run_changes(spark):
    hour = 3_600_000_000
    starts = {job: (job % 7) * hour for job in range(40)}
    cpu = {job: math.nan if job == 11 else float(job % 5) for job in starts}
    rows = [(1, job, 0, at, at + job, cpu[job], 0.0) for job, at in starts.items()]
    events = spark.createDataFrame([(job, 0, "SUBMIT", None if job == 3 else f"p{job % 2}") for job in starts], EVENTS)

    def ratio(value, before):
        mean = sum(before) / len(before)
        return value / mean if mean and math.isfinite(mean) and math.isfinite(value) else None

    expected = {}
    for parity in (0, 1):
        order = sorted((j for j in starts if j % 2 == parity and j != 3), key=lambda j: (starts[j], j))
        for at, job in enumerate(order[1:], 1):
            before = order[max(0, at - 3) : at]
            ratios = (ratio(float(job), before), ratio(cpu[job], [cpu[b] for b in before]))
            expected[job] = (f"p{parity}", len(before), *ratios)
    for size in (3, 4, 1000):
        found = program_run_changes(_trace(spark, rows), events, n_before=3, runs_per_block=size).collect()
        got = {r.job_id: (r.program, r.n_before, r.duration_ratio, r.cpu_ratio) for r in found}
        assert got.keys() == expected.keys() and len(found) == len(got)
        for job, row in expected.items():
            assert got[job][:2] == row[:2] and got[job][2:] == pytest.approx(row[2:]), job
