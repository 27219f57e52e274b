"""Recurring programs: lost work, changes from run to run, run times and memory needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadprism.functions.columns import is_finite
from loadprism.operators.prepare import usage_records
from loadprism.operators.quality import HOUR_MICROS, time_bucket
from loadprism.operators.rollups import job_windows
from loadprism.schema import DAY_MICROS, MICROS_PER_SECOND

END_EVENTS = ("FINISH", "FAIL", "EVICT", "KILL")
#: Runs of a program that one task compares at a time.
RUNS_PER_BLOCK = 10_000
#: Ranks, as a share of all, on each side of a wanted quantile among which it is searched exactly.
QUANTILE_MARGIN = 0.005
#: Values that a quantile sketch keeps at its finest level: exact below, within 0.1 % of ranks beyond.
SKETCH_SIZE = 4_096


def cpu_seconds() -> Column:
    """CPU seconds of a usage record; 0 without a finite rate or a positive duration."""
    valid = is_finite(F.col("cpu_mean")) & (F.col("end_time") > F.col("start_time"))
    lasts = F.col("end_time") - F.col("start_time")
    return F.when(valid, F.col("cpu_mean") * lasts / MICROS_PER_SECOND).otherwise(0.0)


def job_programs(events: DataFrame) -> DataFrame:
    """``job_id, program`` by a job's latest event that names a program; of several
    names at that time the last in code point order counts."""
    named = events.filter("program is not null").groupBy("job_id")
    return named.agg(F.max(F.struct("event_time", "program")).alias("latest")).select("job_id", "latest.program")


def lost_work_by_program(trace: DataFrame, events: DataFrame) -> DataFrame:
    """CPU seconds per program, and those spent on attempts that did not finish.

    A record belongs to its job's first end event at or after the record's start, and
    is lost unless that is a FINISH; FINISH wins among events of one time.  Records
    without such an event are not lost.  Jobs without a program share a null row.

    Records are summed per (job, start) first, so what a job brings to the search for
    its end events grows with the trace's length, not with its tasks.
    """
    usage = trace.groupBy("job_id", F.col("start_time").alias("at")).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum(cpu_seconds()).alias("cpu_seconds")
    )
    ends = (
        events.filter(F.col("event_type").isin(*END_EVENTS))
        .groupBy("job_id", F.col("event_time").alias("at"))
        .agg((F.max((F.col("event_type") == "FINISH").cast("int")) == 0).alias("fails"))
    )
    both = usage.withColumn("fails", F.lit(None).cast("boolean")).unionByName(ends, allowMissingColumns=True)
    # Back in time; an end event comes before the records that start at its moment.
    back = Window.partitionBy("job_id").orderBy(F.desc("at"), F.col("fails").isNull())
    next_end = F.last("fails", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0))
    placed = both.withColumn("lost", F.coalesce(next_end, F.lit(False))).filter("n_records is not null")

    def total(column: str, lost: bool = False):
        return F.sum(F.when(F.col("lost"), F.col(column)).otherwise(0) if lost else F.col(column))

    jobs = placed.groupBy("job_id").agg(
        total("n_records").alias("n_records"),
        total("n_records", lost=True).alias("n_lost"),
        total("cpu_seconds").alias("cpu_seconds"),
        total("cpu_seconds", lost=True).alias("lost_cpu_seconds"),
    )
    sums = ("n_records", "n_lost", "cpu_seconds", "lost_cpu_seconds")
    programs = jobs.join(job_programs(events), "job_id", "left").groupBy("program").agg(*[F.sum(c).alias(c) for c in sums])
    return programs.withColumn("lost_share", F.try_divide("lost_cpu_seconds", "cpu_seconds"))


def _numbered_runs(runs: DataFrame) -> DataFrame:
    """Runs with their ``position`` (from 0) in their program, by first start, then job id.

    Runs are counted per hour and numbered within it, so no task sorts a whole program.
    """
    runs = runs.withColumn("hour", time_bucket("started", HOUR_MICROS))
    earlier = Window.partitionBy("program").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = runs.groupBy("program", "hour").agg(F.count(F.lit(1)).alias("n"))
    hours = hours.select("program", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("program", "hour").orderBy("started", "job_id"))
    numbered = runs.withColumn("number", within).join(hours, ["program", "hour"])
    return numbered.withColumn("position", F.col("before") + F.col("number") - 1)


def program_run_changes(
    trace: DataFrame, events: DataFrame, n_before: int = 10, runs_per_block: int = RUNS_PER_BLOCK
) -> DataFrame:
    """Duration and CPU of each run of a program over their means in up to ``n_before``
    runs just before it.

    A run is a job; jobs without a program and first runs are left out.  A ratio is null
    if the mean is 0 or a value involved is not finite.  A program's runs are compared
    in blocks; the last runs of a block also go to the next one, to be compared with.
    """
    if not 1 <= n_before <= runs_per_block:
        raise ValueError(f"n_before must lie in 1..{runs_per_block}, got {n_before}")
    runs = job_windows(usage_records(trace)).groupBy("job_id").agg(
        F.min("start_time").alias("started"),
        F.sum(F.col("duration").cast("double")).alias("duration"),
        F.sum("cpu_mean").alias("cpu_mean"),
    )
    numbered = _numbered_runs(runs.join(job_programs(events), "job_id"))
    block = F.expr(f"position div {int(runs_per_block)}")
    carried = F.expr(f"position % {int(runs_per_block)}") >= runs_per_block - n_before
    blocks = F.when(carried, F.array(block, block + 1)).otherwise(F.array(block))
    dealt = numbered.select("program", "job_id", "position", "duration", "cpu_mean", block.alias("own"), F.explode(blocks).alias("block"))
    before = Window.partitionBy("program", "block").orderBy("position").rowsBetween(-n_before, -1)

    def ratio(column: str):
        mean, value = F.avg(column).over(before), F.col(column)
        return F.when(is_finite(mean) & is_finite(value), F.try_divide(value, mean))

    compared = dealt.select(
        "program",
        "job_id",
        "own",
        "block",
        F.count(F.lit(1)).over(before).cast("int").alias("n_before"),
        ratio("duration").alias("duration_ratio"),
        ratio("cpu_mean").alias("cpu_ratio"),
    )
    return compared.filter("own = block and n_before > 0").drop("own", "block")


def run_duration_summaries(trace: DataFrame, events: DataFrame) -> DataFrame:
    """``program, day, n_runs, durations``: a quantile sketch of the run times of each program's
    runs that started on each trace day.

    Summaries of any days merge, so stored ones answer later questions without the trace.
    """
    windows = job_windows(usage_records(trace)).groupBy("job_id")
    runs = windows.agg(F.min("start_time").alias("started"), F.sum(F.col("duration").cast("double")).alias("duration"))
    runs = runs.join(job_programs(events), "job_id")
    return runs.groupBy("program", time_bucket("started", DAY_MICROS).alias("day")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.kll_sketch_agg_double("duration", SKETCH_SIZE).alias("durations")
    )


def duration_quantiles(summaries: DataFrame, ranges: Sequence[tuple[int, int]]) -> DataFrame:
    """Median, 90th and 99th percentile of run times per program over ranges of days, first and
    last day included, from :func:`run_duration_summaries`."""
    asked = F.array(*[F.struct(F.lit(a).cast("bigint").alias("first_day"), F.lit(b).cast("bigint").alias("last_day")) for a, b in ranges])
    days = summaries.select("program", "day", "n_runs", "durations", F.inline(asked)).filter("day between first_day and last_day")
    merged = days.groupBy("first_day", "last_day", "program").agg(
        F.sum("n_runs").alias("n_runs"), F.kll_merge_agg_double("durations", SKETCH_SIZE).alias("durations")
    )
    quantiles = [F.kll_sketch_get_quantile_double("durations", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return merged.select("first_day", "last_day", "program", "n_runs", *quantiles)


def recommend_memory_reservations(trace: DataFrame, events: DataFrame, percent: int = 98) -> DataFrame:
    """Memory that a program's tasks should reserve: the least of their peaks that at least
    ``percent`` per cent of them do not exceed.

    ``reserved_hours`` is what the tasks reserve today, over time, and ``recommended_hours``
    what they would reserve.  Tasks without a finite ``mem_max``, and jobs without a program,
    are left out.  Repeated records count in the hours.

    A sketch narrows each program's peaks to about a hundredth around the wanted one; only these are
    sorted, so a program may have any number of tasks.
    """
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must lie in 1..100, got {percent}")
    hours = (F.col("end_time") - F.col("start_time")) / HOUR_MICROS
    reserves = is_finite(F.col("mem_assigned")) & (F.col("end_time") > F.col("start_time"))
    tasks = trace.groupBy("job_id", "task_index").agg(
        F.max(F.when(is_finite(F.col("mem_max")), F.col("mem_max"))).alias("peak"),
        F.sum(F.when(reserves, F.col("mem_assigned") * hours).otherwise(0.0)).alias("reserved_hours"),
        F.sum(F.when(reserves, hours).otherwise(0.0)).alias("hours"),
    )
    tasks = tasks.filter("peak is not null").join(job_programs(events), "job_id")
    around = [max(percent / 100 - QUANTILE_MARGIN, 0.0), min(percent / 100 + QUANTILE_MARGIN, 1.0)]
    programs = tasks.groupBy("program").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.percentile_approx("peak", around, 10_000).alias("around"),
        F.sum("reserved_hours").alias("reserved_hours"),
        F.sum("hours").alias("hours"),
    )
    # Peaks below the range are counted in one row without a value.
    peaks = tasks.groupBy("program", "peak").agg(F.count(F.lit(1)).alias("n"))
    peaks = peaks.join(programs.select("program", "n_tasks", "around"), "program").filter(F.col("peak") <= F.col("around")[1])
    value = F.when(F.col("peak") >= F.col("around")[0], F.col("peak"))
    peaks = peaks.groupBy("program", "n_tasks", value.alias("recommended")).agg(F.sum("n").alias("n"))
    covered = F.sum("n").over(Window.partitionBy("program").orderBy(F.asc_nulls_first("recommended")))
    enough = peaks.withColumn("n_over", F.col("n_tasks") - covered).filter(
        F.col("recommended").isNotNull() & (F.col("n_over") * 100 <= F.col("n_tasks") * (100 - percent))
    )
    least = enough.groupBy("program").agg(F.min(F.struct("recommended", "n_over")).alias("least"))
    return programs.join(least, "program").select(
        "program",
        "n_tasks",
        "least.recommended",
        "least.n_over",
        "reserved_hours",
        (F.col("hours") * F.col("least.recommended")).alias("recommended_hours"),
    )
