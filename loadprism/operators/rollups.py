"""Window and job rollups, the job class rule and class counts.

Two chained aggregations, each with a map-side partial aggregate, so even a job
that holds a large share of all records reaches the shuffle as one partial row
per map task and window (then per job).

The job class follows the shape of a job's records:

* 1 -- exactly one record;
* 2 -- several records, all with one (start_time, end_time);
* 3 -- two or more distinct (start_time, end_time) windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadprism.schema import METRICS


def job_windows(records: DataFrame, key: Sequence[str] = ("job_id",)) -> DataFrame:
    """Per job and exact (start_time, end_time): summed metrics and window class.

    duration is taken once per window, not summed; n_records counts the
    window's records (repeats included); window_class is 2 when several
    records merged, else 1.
    """
    keys = [*key, "start_time", "end_time"]
    return (
        records.groupBy(*keys)
        .agg(*[F.sum(m).alias(m) for m in METRICS], F.count(F.lit(1)).alias("n_records"))
        .select(
            *keys,
            (F.col("end_time") - F.col("start_time")).alias("duration"),
            *METRICS,
            "n_records",
            F.when(F.col("n_records") > 1, 2).otherwise(1).alias("window_class"),
        )
    )


def job_class(n_records: Column, n_windows: Column) -> Column:
    """The class rule from record and distinct-window counts."""
    return (
        F.when(n_windows > 1, F.lit(3))
        .when(n_records > 1, F.lit(2))
        .otherwise(F.lit(1))
        .cast("int")
    )


def job_totals(windows: DataFrame, key: Sequence[str] = ("job_id",)) -> DataFrame:
    """Per job: summed window durations and metrics, record and window counts."""
    return windows.groupBy(*key).agg(
        F.sum(F.col("duration").cast("double")).alias("duration"),
        *[F.sum(m).alias(m) for m in METRICS],
        F.sum("n_records").alias("n_records"),
        F.count(F.lit(1)).alias("n_windows"),
    )


def classify(totals: DataFrame, key: Sequence[str] = ("job_id",)) -> DataFrame:
    """Job profile columns from :func:`job_totals`."""
    return totals.select(
        *key,
        "duration",
        *METRICS,
        job_class(F.col("n_records"), F.col("n_windows")).alias("job_class"),
    )


def job_profiles(windows: DataFrame, key: Sequence[str] = ("job_id",)) -> DataFrame:
    """Per job: duration summed over its distinct windows (overlaps twice, gaps
    not at all), metrics summed over all records (the maxima too), job_class."""
    return classify(job_totals(windows, key), key)


def profile_records(records: DataFrame, key: Sequence[str] = ("job_id",)) -> DataFrame:
    """Records straight to job profiles."""
    return job_profiles(job_windows(records, key), key)


def class_counts(profiles: DataFrame) -> DataFrame:
    """Number of jobs per class present."""
    return profiles.groupBy("job_class").agg(F.count(F.lit(1)).alias("n_jobs"))
