"""Machines: their load at busy moments and when jobs failed, their speed, and when they report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadprism.functions.columns import is_finite
from loadprism.operators.programs import job_programs
from loadprism.operators.quality import HOUR_MICROS, deduplicated_records, time_bucket
from loadprism.schema import FIVE_MINUTES_MICROS

#: Widest time bucket of a search for overlapping records: the period, doubled so many times.
MAX_LEVEL = 32


def _load(metric: str) -> Column:
    value = F.col(metric).cast("double")
    return F.when(is_finite(value), value).otherwise(0.0)


def machine_peak_load(trace: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Per machine: the most records, CPU and memory active at any one moment.

    A record is active from its start up to, but not including, its end; others are
    left out, and repeated deliveries count once.  Null and non-finite metrics count
    as 0.  ``peak_at`` is the earliest moment with ``peak_records``.

    Each record adds its load at its start and takes it away at its end.  Sums are
    carried from time bucket to time bucket and refined within each, so a machine
    with very many records is spread over many tasks.
    """
    sums = ("records", "cpu", "mem")
    records = deduplicated_records(trace).filter("end_time > start_time")
    records = records.select("machine_id", "start_time", "end_time", _load("cpu_mean").alias("cpu"), _load("mem_mean").alias("mem"))
    ends = F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("records"), "cpu", "mem"),
        F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("records"), (-F.col("cpu")).alias("cpu"), (-F.col("mem")).alias("mem")),
    )
    changes = (
        records.select("machine_id", F.inline(ends))
        .groupBy("machine_id", time_bucket("at", bucket_micros).alias("bucket"), "at")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    earlier = Window.partitionBy("machine_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        changes.groupBy("machine_id", "bucket")
        .agg(*[F.sum(c).alias(c) for c in sums])
        .select(
            F.col("machine_id").alias("_machine"),
            F.col("bucket").alias("_bucket"),
            *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in sums],
        )
    )
    within = Window.partitionBy("machine_id", "bucket").orderBy("at")
    moments = (
        changes.select("machine_id", "bucket", "at", *[F.sum(c).over(within).alias(c) for c in sums])
        .join(before, F.col("machine_id").eqNullSafe(F.col("_machine")) & (F.col("bucket") == F.col("_bucket")))
        .select("machine_id", "at", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in sums])
        .filter("records > 0")
    )
    busiest = F.max(F.struct("records", (-F.col("at")).alias("minus_at")))
    return (
        moments.groupBy("machine_id")
        .agg(busiest.alias("busiest"), F.max("cpu").alias("peak_cpu"), F.max("mem").alias("peak_mem"))
        .select(
            "machine_id",
            F.col("busiest.records").alias("peak_records"),
            (-F.col("busiest.minus_at")).alias("peak_at"),
            "peak_cpu",
            "peak_mem",
        )
    )


def load_at_failures(trace: DataFrame, events: DataFrame, period_micros: int = FIVE_MINUTES_MICROS) -> DataFrame:
    """Load of a failed job's machines in the period just before it failed.

    One row per failure (job and time) and machine on which the job was active in the
    period: the jobs active there, the machine's CPU and memory load, and the job's own.
    A record counts with the share of the period that it covers.  Repeated deliveries and
    events count once, null and non-finite metrics as 0.

    Records meet periods by time bucket.  A record lies in the one bucket of its start, in
    buckets at least as wide as the record is long; a period looks into the few
    buckets where such a record may start.  So long records are not repeated.
    """
    period = int(period_micros)
    records = deduplicated_records(trace).filter("end_time > start_time")
    periods_long = F.expr(f"(end_time - start_time - 1) div {period}")
    level = F.when(periods_long > 0, F.least(F.length(F.bin(periods_long)), F.lit(MAX_LEVEL))).otherwise(0)
    width = F.expr(f"shiftleft({period}L, level)")
    bucket = F.floor(F.col("start_time") / width)
    records = records.select(
        "job_id", "machine_id", "start_time", "end_time", _load("cpu_mean").alias("cpu"), _load("mem_mean").alias("mem"), level.alias("level")
    ).withColumn("bucket", bucket)
    levels = [r.level for r in records.select("level").distinct().collect()]  # MAX_LEVEL + 1 rows at most

    def placed(periods: DataFrame) -> DataFrame:
        """Periods with the buckets in which an overlapping record may start."""
        leveled = periods.withColumn("level", F.explode(F.lit(levels).cast("array<int>")))
        first = F.floor((F.col("failed_at") - period) / width) - 1
        return leveled.withColumn("bucket", F.explode(F.sequence(first, F.floor(F.col("failed_at") / width))))

    covered = F.least("end_time", "failed_at") - F.greatest("start_time", F.col("failed_at") - period)
    failures = events.filter("event_type = 'FAIL'").select("job_id", F.col("event_time").alias("failed_at")).distinct()
    own = records.select("job_id", "machine_id", "start_time", "end_time", "level", "bucket")
    hosts = placed(failures).join(own, ["job_id", "level", "bucket"]).filter(covered > 0)
    hosts = hosts.select(F.col("job_id").alias("failed_job"), "failed_at", "machine_id").distinct()

    share = covered / F.lit(float(period))
    met = placed(hosts).join(records, ["machine_id", "level", "bucket"]).filter(covered > 0)
    is_own = F.col("job_id") == F.col("failed_job")
    # Summed per job first, so that counting jobs needs no list of them.
    by_job = met.groupBy("failed_job", "failed_at", "machine_id", "job_id").agg(
        F.sum(F.col("cpu") * share).alias("cpu"), F.sum(F.col("mem") * share).alias("mem")
    )
    return by_job.groupBy(F.col("failed_job").alias("job_id"), F.col("failed_at").alias("event_time"), "machine_id").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.sum("cpu").alias("cpu_load"),
        F.sum("mem").alias("mem_load"),
        F.sum(F.when(is_own, F.col("cpu")).otherwise(0.0)).alias("own_cpu_load"),
        F.sum(F.when(is_own, F.col("mem")).otherwise(0.0)).alias("own_mem_load"),
    )


def find_slow_machines(trace: DataFrame, events: DataFrame) -> DataFrame:
    """How much slower each machine runs its programs than all machines do on average.

    Speed is measured in cycles per instruction, which differs from program to program.  So
    a machine's records are compared with the mean of their programs; above 1 the machine is
    slower than its mix of programs explains.  Repeated deliveries count once; records
    without a finite, positive ``cpi`` or a program are left out.
    """
    records = deduplicated_records(trace).filter(is_finite(F.col("cpi")) & (F.col("cpi") > 0))
    # Summed per job and machine first, so a long-running job brings few rows to the join.
    jobs = records.groupBy("job_id", "machine_id").agg(F.count(F.lit(1)).alias("n_records"), F.sum("cpi").alias("cpi"))
    hosts = jobs.join(job_programs(events), "job_id").groupBy("program", "machine_id")
    hosts = hosts.agg(F.sum("n_records").alias("n_records"), F.sum("cpi").alias("cpi"))
    program = Window.partitionBy("program")  # a row a machine
    mean = F.sum("cpi").over(program) / F.sum("n_records").over(program)
    return (
        hosts.withColumn("expected", F.col("n_records") * mean)
        .groupBy("machine_id")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count(F.lit(1)).alias("n_programs"),
            (F.sum("cpi") / F.sum("expected")).alias("slowdown"),
        )
    )


def reported_hours(trace: DataFrame, silence_micros: int = HOUR_MICROS) -> DataFrame:
    """Records per machine and time bucket of their start: first start, last end and count.

    Buckets are as wide as the silence that ends a period, so records that start in one
    bucket always belong to one period.
    """
    records = trace.filter("end_time > start_time")
    bucket = time_bucket("start_time", silence_micros) * F.lit(int(silence_micros))
    return records.groupBy("machine_id", bucket.alias("bucket")).agg(
        F.min("start_time").alias("started_at"), F.max("end_time").alias("ended_at"), F.count(F.lit(1)).alias("n_records")
    )


def machine_periods(hours: DataFrame, silence_micros: int = HOUR_MICROS) -> DataFrame:
    """Periods in which each machine reported without a silence longer than ``silence_micros``,
    from :func:`reported_hours`: one task compares a row per machine and hour, not the records."""
    by_time = Window.partitionBy("machine_id").orderBy("started_at")
    before = F.max("ended_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("started_at") - before > int(silence_micros), F.lit(True))
    numbered = hours.withColumn("starts", starts.cast("int"))
    numbered = numbered.withColumn("period", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("machine_id", "period").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_records").alias("n_records")
    ).drop("period")
