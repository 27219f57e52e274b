"""The five outputs of a profiling run, each as Parquet (default) or text.

Text uses the line layouts of :mod:`loadprism.operators.render`;
every writer refuses an existing path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadprism.operators import render
from loadprism.sinks import write_table, write_text_lines


def _check(fmt: str) -> None:
    if fmt not in ("parquet", "text"):
        raise ValueError(f"format must be 'parquet' or 'text', got {fmt!r}")


def write_job_windows(windows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Window rollup: a table, or ``(job,start,end,[15 doubles])`` lines."""
    _check(fmt)
    if fmt == "text":
        write_text_lines(render.job_windows_text(windows), path)
    else:
        write_table(windows, path)


def write_jobs(jobs: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Job profiles: a table, or ``(job,[12 doubles])`` lines."""
    _check(fmt)
    if fmt == "text":
        write_text_lines(render.job_profiles_text(jobs), path)
    else:
        write_table(jobs, path)


def write_class_counts(counts: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Jobs per class: a table, or ``(3.0,count)`` lines."""
    _check(fmt)
    if fmt == "text":
        write_text_lines(render.class_counts_text(counts), path)
    else:
        write_table(counts, path)


def write_cluster_members(assignments: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Assigned jobs, one folder per cluster: rows, or ``(cluster,[12 doubles])``
    lines, one per member, so no row or line holds a whole cluster."""
    _check(fmt)
    if fmt == "text":
        write_text_lines(render.member_lines_text(assignments), path, partition_by="cluster_id")
    else:
        write_table(assignments, path, partition_by="cluster_id")


def write_class_centroids(centroids: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Class centroids: a table, or one ``(cluster,[[...], ...])`` line per cluster."""
    _check(fmt)
    if fmt == "text":
        write_text_lines(render.class_centroids_text(centroids), path)
    else:
        write_table(centroids, path)
