"""Composable chains: records to windows, jobs, classes and clusters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadprism.operators import clustering, prepare, rollups
from loadprism.schema import DEFAULT_K, DEFAULT_SEED
from loadprism.sources.lines import csv_lines, parse_usage_lines


@dataclass
class Profiles:
    """The frames of one profiling run, each built lazily from the last."""

    records: DataFrame
    windows: DataFrame
    jobs: DataFrame
    class_counts: DataFrame


def profile(records: DataFrame) -> Profiles:
    """Records (job_id, start_time, end_time, duration, metrics) to windows,
    job profiles and class counts."""
    windows = rollups.job_windows(records)
    jobs = rollups.job_profiles(windows)
    return Profiles(records, windows, jobs, rollups.class_counts(jobs))


def profile_trace(trace: DataFrame) -> Profiles:
    """:func:`profile` of the typed trace table."""
    return profile(prepare.usage_records(trace))


def line_records(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Typed records of the ``.csv`` files among exported lines."""
    return parse_usage_lines(csv_lines(lines), strict=strict)


def combined_records(trace: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed trace records and parsed CSV lines as one record set keyed by
    job id text (trace ids as plain decimal text)."""
    typed = prepare.usage_records(trace).withColumn("job_id", F.col("job_id").cast("string"))
    parsed = line_records(lines).drop("file_name", "line_no")
    return typed.unionByName(parsed)


@dataclass
class Clusters:
    seeds: DataFrame
    assignments: DataFrame
    class_centroids: DataFrame


def cluster(jobs: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> Clusters:
    """One assignment pass from k sampled seed jobs, then class centroids."""
    seeds = clustering.seed_jobs(jobs, k, seed)
    assignments = clustering.assign_clusters(jobs, seeds, max_seeds=k)
    return Clusters(seeds, assignments, clustering.class_centroids(assignments))
