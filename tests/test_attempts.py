"""Attempts to run jobs, bills that late records correct, and memory recommendations, on small inputs."""

from __future__ import annotations

import datetime
import random

import pytest

from loadprism.operators.attempts import job_attempts, latest_before
from loadprism.operators.capacity import find_slow_machines
from loadprism.operators.programs import recommend_memory_reservations
from loadprism.plans import billing
from loadprism.plans.billing import UsageLedger

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR
TRACE = (
    "job_id long, task_index long, machine_id long, start_time long, end_time long, cpu_mean double, mem_mean double, "
    "mem_max double, mem_assigned double, cpi double, source_file string, ingest_ts timestamp"
)
EVENTS = "job_id long, event_time long, event_type string, user_name string, program string, scheduling_class int"


def _usage(job=1, task=0, machine=1, start=0, hours=1.0, cpu=1.0, mem=0.5, peak=0.5, assigned=1.0, cpi=1.0, loaded=0):
    at = datetime.datetime(2026, 10, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(microseconds=loaded)
    return (job, task, machine, start, start + int(hours * HOUR), cpu, mem, peak, assigned, cpi, f"file-{loaded}", at)


def test_latest_before(spark):
    draw = random.Random(3)
    rows = sorted({(draw.randrange(3), draw.randrange(-50, 50)) for _ in range(120)})
    changes = {(job, draw.randrange(-40, 40)): draw.randrange(9) for job in (0, 1, 7) for _ in range(12)}
    expected = {}
    for job, at in rows:
        known = [(t, v) for (j, t), v in changes.items() if j == job and t <= at]
        expected[job, at] = max(known)[1] if known else None
    left = spark.createDataFrame(rows, "job_id long, at long")
    right = spark.createDataFrame([(*k, v) for k, v in changes.items()], "job_id long, at long, owner int")
    for bucket in (1, 7, 1000):
        assert {(r.job_id, r.at): r.owner for r in latest_before(left, right, "owner", bucket).collect()} == expected
    assert latest_before(left, right.filter("false"), "owner").filter("owner is null").count() == len(rows)


def test_job_attempts(spark):
    # Made-up events: job 1 fails and runs again at that moment, is interrupted by a third
    # attempt and then finishes and is killed at one time; job 2 was queued before the trace.
    times = [
        (1, 5, "SUBMIT"), (1, 9, "SCHEDULE"), (1, 9, "SCHEDULE"), (1, 20, "FAIL"), (1, 20, "SCHEDULE"), (1, 30, "SCHEDULE"),
        (1, 40, "KILL"), (1, 40, "FINISH"), (1, 50, "EVICT"), (2, 0, "SUBMIT"), (2, 3, "SCHEDULE"), (3, 1, "SUBMIT"), (3, 2, "KILL"),
    ]
    events = spark.createDataFrame([(*t, None, None, 2) for t in times], EVENTS)
    second = 1 / 3600
    rows = [_usage(start=s, hours=second) for s in (8, 9, 19, 20, 45, 45)] + [_usage(job=3), _usage(job=9)]
    found = job_attempts(spark.createDataFrame(rows, TRACE), events)
    assert found.columns[:3] == ["job_id", "attempt", "started_at"]
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, 9, 2, 20, "FAIL", 4, 2, 2.0),
        (1, 2, 20, 2, None, None, 0, 1, 1.0),
        (1, 3, 30, 2, 40, "FINISH", None, 2, 2.0),
        (2, 1, 3, 2, None, None, None, 0, 0.0),
    ]
    assert job_attempts(spark.createDataFrame(rows, TRACE), events.filter("false")).count() == 0


def test_bills_do_not_depend_on_runs(spark, scratch):
    events = [(1, 0, "SUBMIT", "ann", None, 0), (1, DAY, "SCHEDULE", "bob", None, 0), (2, 2 * DAY, "SUBMIT", "cy", None, 0)]
    events = spark.createDataFrame(events, EVENTS)
    rows = [
        _usage(start=0, loaded=HOUR),
        _usage(start=0, loaded=5 * DAY),  # delivered again
        _usage(start=HOUR, loaded=2 * DAY),  # the last moment of the first bill
        _usage(start=HOUR, task=1, loaded=2 * DAY + 1),
        _usage(start=DAY, loaded=DAY),
        _usage(job=2, start=DAY, cpu=float("nan"), loaded=9 * DAY),
    ]
    trace = spark.createDataFrame(rows, TRACE)
    expected = {(0, "ann"): (3, 3.0, 1.5, 2.0, 1.0), (1, "bob"): (1, 1.0, 0.5, 1.0, 0.5), (1, None): (1, 0.0, 0.5, 0.0, 0.0)}

    def totals(ledger):
        return {(r.day, r.user_name): tuple(r[2:]) for r in ledger.totals().collect()}

    often = UsageLedger(spark, f"{scratch}/often")
    assert often.all_loaded(trace) == 9 * DAY
    often.bill(trace, events, DAY)
    assert totals(often) == {}
    often.bill(trace, events, 2 * DAY)
    first = often.entries().collect()
    assert totals(often) == {(0, "ann"): (2, 2.0, 1.0, 2.0, 1.0)}
    for until in (2 * DAY + 1, 4 * DAY, 9 * DAY, 9 * DAY, 3 * DAY):
        often = UsageLedger(spark, f"{scratch}/often")  # as after a restart
        often.bill(trace, events, until)
    assert totals(often) == expected and set(first) <= set(often.entries().collect())
    once = UsageLedger(spark, f"{scratch}/once")
    once.bill(trace, events, 9 * DAY)
    assert totals(once) == expected


def test_a_bill_looks_for_owners_without_reading_the_trace_again(spark, scratch, monkeypatch):
    spark.createDataFrame([_usage(start=0, loaded=HOUR), _usage(job=2, start=0, loaded=HOUR)], TRACE).write.parquet(f"{scratch}/trace")
    trace, seen = spark.read.parquet(f"{scratch}/trace"), []
    monkeypatch.setattr(billing, "latest_before", lambda rows, *rest: seen.append(rows) or latest_before(rows, *rest))
    ledger = UsageLedger(spark, f"{scratch}/bills")
    ledger.bill(trace, spark.createDataFrame([(1, 0, "SUBMIT", "ann", None, 0)], EVENTS), 2 * DAY)
    assert len(seen) == 1 and not set(seen[0].inputFiles()) & set(trace.inputFiles())
    assert {(r.user_name, r.n_records) for r in ledger.totals().collect()} == {("ann", 1), (None, 1)}


@pytest.mark.parametrize("percent", [50, 98, 100])
def test_recommend_memory_reservations(spark, percent):
    draw = random.Random(8)
    peaks = {size: [draw.choice([draw.random(), 0.25]) for _ in range(size)] for size in (1, 2, 3, 49, 50, 51, 100, 1000)}
    rows = [_usage(job=size, task=t, peak=p) for size, values in peaks.items() for t, p in enumerate(values)]
    rows += [_usage(job=3, task=9, peak=None), _usage(job=3, task=0, peak=-1.0, assigned=None), _usage(job=4)]
    events = spark.createDataFrame([(size, 0, "SUBMIT", None, f"p{size}", 0) for size in peaks], EVENTS)
    found = {r.program: tuple(r[1:]) for r in recommend_memory_reservations(spark.createDataFrame(rows, TRACE), events, percent).collect()}
    assert found.keys() == {f"p{size}" for size in peaks}
    for size, values in peaks.items():
        best = min(v for v in values if 100 * sum(p <= v for p in values) >= percent * size)
        expected = (size, best, sum(p > best for p in values), float(size), size * best)
        assert found[f"p{size}"] == pytest.approx(expected), size


def test_find_slow_machines(spark):
    rows = [_usage(machine=1, cpi=1.0), _usage(machine=2, cpi=3.0), _usage(machine=2, cpi=3.0, loaded=5), _usage(job=2, machine=2, cpi=8.0)]
    rows += [_usage(job=2, machine=3, cpi=bad) for bad in (None, 0.0, float("nan"))] + [_usage(job=3, machine=4)]
    events = spark.createDataFrame([(1, 0, "SUBMIT", None, "a", 0), (2, 0, "SUBMIT", None, "b", 0)], EVENTS)
    found = find_slow_machines(spark.createDataFrame(rows, TRACE), events).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 1, 0.5), (2, 2, 2, 1.1)]
