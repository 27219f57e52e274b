"""Text layouts of the profiling outputs, one string column ``value``.

Doubles are written as Java prints them (see :mod:`loadprism.functions.text`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadprism.functions.text import java_double_text, java_vector_text
from loadprism.schema import FEATURES, METRICS

WINDOW_SLOTS = ("job_id", "start_time", "end_time", "duration", *METRICS, "window_class")


def _plain(c: str) -> Column:
    return F.col(c).cast("string")


def _slot(c: str) -> Column:
    if c == "job_id":
        # An empty id is 0.0; other ids that are not numbers have no double value.
        text = F.col(c).cast("string")
        return F.when(text == "", F.lit(0.0)).otherwise(F.coalesce(text.try_cast("double"), F.lit(float("nan"))))
    return F.col(c)


def job_windows_text(windows: DataFrame) -> DataFrame:
    """``(job,start,end,[15 doubles])`` per window; the job id is repeated as
    the first double (0.0 when it is empty, NaN when it is another text)."""
    return windows.select(
        F.concat(
            F.lit("("),
            _plain("job_id"),
            F.lit(","),
            _plain("start_time"),
            F.lit(","),
            _plain("end_time"),
            F.lit(","),
            java_vector_text([_slot(c) for c in WINDOW_SLOTS]),
            F.lit(")"),
        ).alias("value")
    )


def job_profiles_text(profiles: DataFrame) -> DataFrame:
    """``(job,[12 doubles])`` per job."""
    return profiles.select(
        F.concat(
            F.lit("("), _plain("job_id"), F.lit(","), java_vector_text([F.col(c) for c in FEATURES]), F.lit(")")
        ).alias("value")
    )


def class_counts_text(counts: DataFrame) -> DataFrame:
    """``(3.0,4410)`` per class present."""
    return counts.select(
        F.concat(
            F.lit("("), java_double_text(F.col("job_class")), F.lit(","), _plain("n_jobs"), F.lit(")")
        ).alias("value")
    )


def class_centroids_text(centroids: DataFrame) -> DataFrame:
    """``(cluster,[[12 doubles], ...])`` per non-empty cluster, vectors in
    ascending class order; at most three vectors per line."""
    vec = java_vector_text([F.col(c) for c in FEATURES])
    per_cluster = centroids.groupBy("cluster_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("job_class"), vec.alias("v")))).alias("_vs")
    )
    return per_cluster.select(
        F.concat(
            F.lit("("),
            _plain("cluster_id"),
            F.lit(",["),
            F.array_join(F.transform("_vs", lambda s: s["v"]), ", "),
            F.lit("])"),
        ).alias("value")
    )


def member_lines_text(assignments: DataFrame) -> DataFrame:
    """``(cluster,[12 doubles])`` per assigned job: the cluster-members output
    written one member per line, so no line holds a whole cluster."""
    return assignments.select(
        "cluster_id",
        F.concat(
            F.lit("("), _plain("cluster_id"), F.lit(",["), java_vector_text([F.col(c) for c in FEATURES]), F.lit("])")
        ).alias("value"),
    )
