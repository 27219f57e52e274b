"""What applied at the time of a record, and the attempts to run a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadprism.operators.programs import END_EVENTS, cpu_seconds
from loadprism.operators.quality import time_bucket
from loadprism.schema import DAY_MICROS


def latest_before(rows: DataFrame, changes: DataFrame, value: str, bucket_micros: int = DAY_MICROS) -> DataFrame:
    """``rows`` with ``value`` as their job's latest change at or before the row's time left it.

    Both sides have ``job_id`` and a time ``at``; ``changes`` holds at most one row, with a
    value, per job and time.  Rows before the job's first change get null.

    Values are carried from time bucket to time bucket and refined within each, so a job
    with very many rows is spread over many tasks.
    """
    placed = rows.unionByName(changes.withColumn("_change", F.lit(True)), allowMissingColumns=True)
    placed = placed.withColumn("_bucket", time_bucket("at", bucket_micros))
    earlier = Window.partitionBy("job_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy("job_id", "_bucket").agg(F.max_by(value, F.when(F.col("_change"), F.col("at"))).alias("_last"))
    buckets = buckets.select("job_id", "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    # A change comes before the rows of its moment.
    so_far = Window.partitionBy("job_id", "_bucket").orderBy("at", F.col("_change").isNull())
    within = F.last(value, ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    found = placed.withColumn(value, within).filter("_change is null").join(buckets, ["job_id", "_bucket"], "left")
    return found.withColumn(value, F.coalesce(value, "_carried")).select(*rows.columns, value)


def attempt_times(events: DataFrame) -> DataFrame:
    """One row per attempt to run a job: when it started and ended, how, and how long it waited.

    Each moment at which a job is scheduled starts an attempt.  It ends with the job's next
    end event, unless another attempt starts before; FINISH wins among end events of one
    time.  It waited since the job was last submitted or ended, if that was after the
    attempt before; events at time 0 may be older than the trace and give no wait.
    """
    kind, ends = F.col("event_type"), F.col("event_type").isin(*END_EVENTS)
    moments = (
        events.filter(ends | kind.isin("SUBMIT", "SCHEDULE"))
        .groupBy("job_id", "event_time")
        .agg(
            F.max(F.when(kind == "SCHEDULE", F.col("event_time"))).alias("started_at"),
            F.max(F.when(kind == "SCHEDULE", F.col("scheduling_class"))).alias("scheduling_class"),
            F.max(F.when(kind != "SCHEDULE", F.col("event_time"))).alias("queued_at"),
            F.min(F.when(ends, F.struct((kind != "FINISH").alias("fails"), "event_time", "event_type"))).alias("end"),
        )
    )
    job = Window.partitionBy("job_id")
    onward, back = job.orderBy("event_time"), job.orderBy(F.desc("event_time"))

    def nearest(column: str, order, last: int = -1):
        return F.last(column, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, last))

    known = moments.select(
        "*",
        nearest("started_at", onward).alias("start_before"),
        nearest("queued_at", onward, last=0).alias("queued_since"),
        nearest("started_at", back).alias("next_start"),
        nearest("end", back).alias("next_end"),
    ).filter("started_at is not null")
    own_end = F.col("next_start").isNull() | (F.col("next_end.event_time") <= F.col("next_start"))
    own_wait = F.coalesce(F.col("queued_since") > F.col("start_before"), F.lit(True)) & (F.col("queued_since") != 0)
    return known.select(
        "job_id",
        F.row_number().over(job.orderBy("started_at")).cast("int").alias("attempt"),
        "started_at",
        "scheduling_class",
        F.when(own_end, F.col("next_end.event_time")).alias("ended_at"),
        F.when(own_end, F.col("next_end.event_type")).alias("outcome"),
        F.when(own_wait, F.col("started_at") - F.col("queued_since")).alias("waited"),
    )


def job_attempts(trace: DataFrame, events: DataFrame) -> DataFrame:
    """:func:`attempt_times` with the usage records and CPU seconds of each attempt.

    A record belongs to its job's latest attempt that started at or before the record;
    repeated records count.
    """
    attempts = attempt_times(events)
    usage = trace.groupBy("job_id", F.col("start_time").alias("at")).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum(cpu_seconds()).alias("cpu_seconds")
    )
    placed = latest_before(usage, attempts.select("job_id", F.col("started_at").alias("at"), "attempt"), "attempt")
    used = placed.filter("attempt is not null").groupBy("job_id", "attempt")
    used = used.agg(F.sum("n_records").alias("n_records"), F.sum("cpu_seconds").alias("cpu_seconds"))
    return attempts.join(used, ["job_id", "attempt"], "left").fillna({"n_records": 0, "cpu_seconds": 0.0})
