"""Data-quality and load reports over the typed trace.

All are grouped aggregations with map-side partial aggregation; none holds a
whole job in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadprism.operators.prepare import usage_records
from loadprism.operators.rollups import job_windows, profile_records
from loadprism.schema import (
    DAY_MICROS,
    FIVE_MINUTES_MICROS,
    METRICS,
    MICROS_PER_SECOND,
    QUALITY_COLUMNS,
    TRACE_EPOCH_MICROS,
    WINDOW_KEY,
)

DELIVERY_COLUMNS = ("source_file", "ingest_ts")
#: Copies of a record share these, and few other records do.
TASK_WINDOW = (*WINDOW_KEY, "task_index")
HOUR_MICROS = 3600 * MICROS_PER_SECOND


def missing_metric_counts(trace: DataFrame, columns=QUALITY_COLUMNS) -> DataFrame:
    """Per metric column: all rows, nulls, NaNs and the null share (one pass)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"{c}__null"))
        aggs.append(F.sum(F.when(F.isnan(F.col(c)), 1).otherwise(0)).alias(f"{c}__nan"))
    one = trace.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("metric"),
                F.coalesce(F.col(f"{c}__null"), F.lit(0)).cast("bigint").alias("n_null"),
                F.coalesce(F.col(f"{c}__nan"), F.lit(0)).cast("bigint").alias("n_nan"),
            )
            for c in columns
        ]
    )
    return one.select("n_rows", F.inline(rows)).select(
        "metric",
        "n_rows",
        "n_null",
        "n_nan",
        F.try_divide("n_null", "n_rows").cast("double").alias("null_share"),
    )


def time_bucket(column: str, width: int) -> Column:
    """Number of the ``width`` long bucket that a time lies in, rounded down and exact for any BIGINT."""
    return F.expr(f"{column} div {int(width)} - if({column} % {int(width)} < 0, 1, 0)")


def _record_columns(trace: DataFrame) -> list[str]:
    return [c for c in trace.columns if c not in DELIVERY_COLUMNS]


def duplicate_usage_records(trace: DataFrame) -> DataFrame:
    """Groups of two or more rows equal on every trace field (null = null,
    NaN = NaN), with the number of copies and of distinct delivering files."""
    keys = _record_columns(trace)
    per_file = trace.repartition(*TASK_WINDOW).groupBy(*keys, "source_file").agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_file.groupBy(*keys)
        .agg(F.sum("_c").alias("n_copies"), F.count(F.lit(1)).alias("n_files"))
        .filter(F.col("n_copies") >= 2)
        .select("job_id", "task_index", "start_time", "end_time", "machine_id", "n_copies", "n_files")
    )


def deduplicated_records(trace: DataFrame, placed_by: tuple[str, ...] = TASK_WINDOW) -> DataFrame:
    """One row per distinct trace record, ignoring the delivery columns.  Later grouping by
    ``placed_by`` needs no further shuffle."""
    return trace.repartition(*placed_by).dropDuplicates(_record_columns(trace))


def first_deliveries(trace: DataFrame) -> DataFrame:
    """One row per distinct trace record with ``loaded_at``, when it was first loaded."""
    records = trace.repartition(*TASK_WINDOW).groupBy(*_record_columns(trace))
    return records.agg(F.min("ingest_ts").alias("loaded_at"))


def deduplicated_job_profiles(trace: DataFrame) -> DataFrame:
    """Job profiles after collapsing repeated deliveries of the same record."""
    return profile_records(usage_records(deduplicated_records(trace, WINDOW_KEY)))


def invalid_durations(trace: DataFrame) -> DataFrame:
    """Records whose end time is not after their start time, repeats kept."""
    return trace.filter(F.col("end_time") <= F.col("start_time")).select(
        "job_id",
        "task_index",
        "start_time",
        "end_time",
        (F.col("end_time") - F.col("start_time")).alias("duration"),
        "source_file",
    )


def late_usage_records(trace: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Records loaded more than ``threshold_seconds`` after their window ended.

    The window's end instant is trace time 0 plus the greater of start and end.
    """
    event_end = F.lit(TRACE_EPOCH_MICROS) + F.greatest(F.col("start_time"), F.col("end_time"))
    lateness = F.unix_micros(F.col("ingest_ts")) - event_end
    return (
        trace.withColumn("_late", lateness)
        .filter(F.col("_late") > F.lit(int(threshold_seconds) * MICROS_PER_SECOND))
        .select(
            "job_id",
            "task_index",
            "start_time",
            "end_time",
            "source_file",
            "ingest_ts",
            F.expr(f"_late div {MICROS_PER_SECOND}").cast("bigint").alias("lateness_seconds"),
        )
    )


def job_span_report(trace: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Per job: summed window durations against the time actually covered.

    Windows are a job's distinct (start, end) pairs with end > start.  Each adds
    one event at its start and takes one away at its end, whatever its length.
    Events are summed per (job, time bucket); the number of open windows is carried
    from bucket to bucket, and covered time is measured within each, so a job with
    very many windows is spread over many tasks instead of one sorted partition.
    """
    windows = (
        trace.select("job_id", "start_time", "end_time")
        .filter(F.col("end_time") > F.col("start_time"))
        .dropDuplicates(["job_id", "start_time", "end_time"])
    )
    totals = windows.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.sum(F.col("end_time") - F.col("start_time")).alias("summed_duration"),
        (F.max("end_time") - F.min("start_time")).alias("span"),
    )
    ends = F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")),
    )
    events = (
        windows.select("job_id", F.inline(ends))
        .groupBy("job_id", time_bucket("at", bucket_micros).alias("bucket"), "at")
        .agg(F.sum("change").alias("change"))
    )
    by_time = Window.partitionBy("job_id").orderBy("bucket")
    buckets = events.groupBy("job_id", "bucket").agg(F.sum("change").alias("change"), F.min("at").alias("first"))
    buckets = buckets.select(
        F.col("job_id").alias("_job"),
        F.col("bucket").alias("_bucket"),
        (F.sum("change").over(by_time) - F.col("change")).alias("open_before"),
        F.lead("first").over(by_time).alias("next_first"),
    )
    within = Window.partitionBy("job_id", "bucket").orderBy("at")
    steps = events.select(
        "job_id", "bucket", "at", F.sum("change").over(within).alias("opened"), F.lead("at").over(within).alias("next_at")
    ).join(buckets, F.col("job_id").eqNullSafe(F.col("_job")) & (F.col("bucket") == F.col("_bucket")))
    lasts = F.coalesce("next_at", "next_first") - F.col("at")
    covered = steps.groupBy(F.col("job_id").alias("_job")).agg(
        F.sum(F.when(F.col("open_before") + F.col("opened") > 0, lasts).otherwise(0)).alias("covered_duration")
    )
    return totals.join(covered, F.col("job_id").eqNullSafe(F.col("_job"))).select(
        "job_id",
        "n_windows",
        "summed_duration",
        "covered_duration",
        "span",
        (F.col("summed_duration") - F.col("covered_duration")).alias("overlap"),
        (F.col("span") - F.col("covered_duration")).alias("gap"),
    )


def rollup_totals_check(trace: DataFrame) -> DataFrame:
    """Metric totals over records, the window rollup and job profiles."""
    records = usage_records(trace)
    windows = job_windows(records)
    profiles = profile_records(records)

    def totals(df: DataFrame, name: str) -> DataFrame:
        one = df.agg(*[F.sum(m).alias(m) for m in METRICS])
        return one.unpivot([], list(METRICS), "metric", name)

    return (
        totals(records, "records_total")
        .join(totals(windows, "windows_total"), "metric")
        .join(totals(profiles, "jobs_total"), "metric")
    )


def top_jobs_by_records(trace: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` jobs with the most records (ties by smaller job id)."""
    per_window = trace.groupBy("job_id", "start_time", "end_time").agg(F.count(F.lit(1)).alias("_c"))
    per_job = per_window.groupBy("job_id").agg(
        F.sum("_c").alias("n_records"), F.count(F.lit(1)).alias("n_windows")
    )
    total = trace.select(F.count(F.lit(1))).scalar()
    order = [F.col("n_records").desc(), F.col("job_id").asc()]
    top = per_job.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "job_id",
        "n_records",
        "n_windows",
        (F.col("n_records") / total).cast("double").alias("share"),
    )


def load_partials(trace: DataFrame) -> DataFrame:
    """Per five-minute trace window and job: records and summed CPU / memory."""
    w = time_bucket("start_time", FIVE_MINUTES_MICROS)
    return (
        trace.select(
            (w * F.lit(FIVE_MINUTES_MICROS)).alias("window_start"),
            "job_id",
            F.coalesce(F.col("cpu_mean"), F.lit(0.0)).alias("cpu_mean"),
            F.coalesce(F.col("mem_mean"), F.lit(0.0)).alias("mem_mean"),
        )
        .groupBy("window_start", "job_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.sum("cpu_mean").alias("cpu_total"),
            F.sum("mem_mean").alias("mem_total"),
        )
    )


def load_from_partials(partials: DataFrame) -> DataFrame:
    """Cluster-wide load per window from :func:`load_partials` rows."""
    return partials.groupBy("window_start").agg(
        F.sum("n_records").alias("n_records"),
        F.count(F.lit(1)).alias("n_jobs"),
        F.sum("cpu_total").alias("cpu_total"),
        F.sum("mem_total").alias("mem_total"),
    )


def cluster_load_by_window(trace: DataFrame) -> DataFrame:
    """Records, distinct jobs and total CPU and memory per five-minute window."""
    return load_from_partials(load_partials(trace))


def approx_duration_quantiles_by_class(profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p90 / p99 of job duration per class (mergeable
    quantile sketches; each value is a real job's duration)."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        profiles.groupBy("job_class")
        .agg(F.count(F.lit(1)).alias("n_jobs"), q.alias("_q"))
        .select(
            "job_class",
            "n_jobs",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_distinct_jobs_per_day(trace: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per trace day: exact record count and a HyperLogLog distinct-job estimate."""
    return trace.groupBy(time_bucket("start_time", DAY_MICROS).alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("job_id", log_buckets)).alias("approx_jobs"),
    )


def returning_jobs_by_day(trace: DataFrame) -> DataFrame:
    """For each pair of trace days with records: jobs active on the earlier day, and how many of
    them are also active on the later one, both counted exactly.

    A job is active on the days on which its records start.  Each job brings its few days
    to one shuffle, however many records it has; pairs of days are counted from there.
    """
    days = F.sort_array(F.collect_set(time_bucket("start_time", DAY_MICROS)))
    pairs = (
        "flatten(transform(days, (a, i) -> transform(slice(days, i + 1, size(days)), b -> "
        "named_struct('earlier_day', a, 'later_day', b))))"
    )
    jobs = trace.groupBy("job_id").agg(days.alias("days"))
    counts = jobs.select(F.inline(F.expr(pairs))).groupBy("earlier_day", "later_day").agg(F.count(F.lit(1)).alias("n_jobs"))
    # A day paired with itself counts its jobs; all days in one row give the pairs without any.
    own = counts.filter("earlier_day = later_day").select("earlier_day", F.col("n_jobs").alias("earlier_jobs"))
    all_pairs = own.agg(F.sort_array(F.collect_set("earlier_day")).alias("days")).select(F.inline(F.expr(pairs)))
    found = all_pairs.filter("earlier_day < later_day").join(own, "earlier_day").join(counts, ["earlier_day", "later_day"], "left")
    return found.select("earlier_day", "later_day", "earlier_jobs", F.coalesce("n_jobs", F.lit(0)).alias("returning_jobs"))
