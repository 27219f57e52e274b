"""The whole batch job, over raw CSV files or over the typed trace table.

Both runs cut lineage at the two frames every output shares -- the window
rollup and the job profiles -- by writing them once as Parquet (under the
shared checkpoint folder, or as the run's own output tables) and reading them
back, so a lost executor recomputes from there and not from the raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadprism.operators import clustering, rollups
from loadprism.operators.prepare import usage_records
from loadprism.schema import DEFAULT_K, DEFAULT_SEED
from loadprism.session import materialize
from loadprism.sinks import outputs, refuse_existing, write_table
from loadprism.sources.lines import parse_usage_lines, read_usage_text

TEXT_OUTPUTS = ("job_windows", "job_profiles", "class_counts", "cluster_members", "class_centroids")
TABLE_OUTPUTS = ("job_windows", "job_profiles", "class_counts", "assignments", "class_centroids")


def profile_usage_lines(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Profile, classify and cluster CSV usage lines; write five text outputs.

    ``lines`` has ``file_name`` and ``value``; every line is used.
    Outputs under ``output_dir``: job_windows, job_profiles, class_counts,
    cluster_members (one line per member, one sub-folder per cluster) and
    class_centroids.  A malformed line fails the run before anything is
    written; an existing ``output_dir`` is refused.  Returns the class
    centroids.
    """
    out = output_dir.rstrip("/")
    refuse_existing(spark, out)
    records = parse_usage_lines(lines).drop("file_name", "line_no")
    # Writing the rollup reads every line, so a malformed one fails here,
    # before any output is written.
    windows = materialize(rollups.job_windows(records), "job-windows")
    jobs = materialize(rollups.job_profiles(windows), "job-profiles")
    seeds = clustering.seed_jobs(jobs, k, seed)
    assignments = clustering.assign_clusters(jobs, seeds, max_seeds=k)
    centroids = clustering.class_centroids(assignments)

    outputs.write_job_windows(windows, f"{out}/job_windows", "text")
    outputs.write_jobs(jobs, f"{out}/job_profiles", "text")
    outputs.write_class_counts(rollups.class_counts(jobs), f"{out}/class_counts", "text")
    outputs.write_cluster_members(assignments, f"{out}/cluster_members", "text")
    outputs.write_class_centroids(centroids, f"{out}/class_centroids", "text")
    return centroids


def profile_usage_files(
    spark: SparkSession,
    input_glob: str,
    output_dir: str,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """:func:`profile_usage_lines` over every file that matches ``input_glob``,
    whatever its name."""
    return profile_usage_lines(spark, read_usage_text(spark, input_glob), output_dir, k, seed)


def profile_usage_table(
    spark: SparkSession,
    trace: DataFrame,
    output_dir: str,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """The batch job over typed trace records, writing Parquet tables.

    Tables under ``output_dir``: job_windows, job_profiles, class_counts,
    assignments (partitioned by cluster_id) and class_centroids.  Returns job
    profiles with their cluster id, read from the written tables.
    """
    out = output_dir.rstrip("/")
    refuse_existing(spark, out)
    windows = rollups.job_windows(usage_records(trace))
    write_table(windows, f"{out}/job_windows")
    windows = spark.read.parquet(f"{out}/job_windows")
    write_table(rollups.job_profiles(windows), f"{out}/job_profiles")
    jobs = spark.read.parquet(f"{out}/job_profiles")
    write_table(rollups.class_counts(jobs), f"{out}/class_counts")
    seeds = clustering.seed_jobs(jobs, k, seed)
    assigned = clustering.assign_clusters(jobs, seeds, max_seeds=k)
    write_table(
        assigned.select("job_id", "job_class", "cluster_id", "distance"),
        f"{out}/assignments",
        partition_by="cluster_id",
    )
    # Assignment is a narrow projection of the written job table, so the
    # centroids and the returned rows recompute it instead of joining.
    write_table(clustering.class_centroids(assigned), f"{out}/class_centroids")
    return assigned.select(*jobs.columns, "cluster_id")
