"""Work with centroids saved by earlier runs: scoring and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadprism.functions.columns import euclidean_distance
from loadprism.operators.clustering import MAX_SEEDS, _finite_scores, _scored, centroid_array
from loadprism.schema import FEATURES

MEASURES = FEATURES[:-1]
# A saved run holds one to three vectors per cluster (one per class), so an
# array of MAX_SEEDS vectors covers this many cluster ids.
CLUSTERS_PER_ARRAY = MAX_SEEDS // 3


def latest_run_vectors(vectors: DataFrame) -> DataFrame:
    """The saved vectors of the run with the greatest run name."""
    latest = vectors.select(F.max("run")).scalar()
    return vectors.filter(F.col("run") == latest)


def assign_to_saved_centroids(profiles: DataFrame, vectors: DataFrame) -> DataFrame:
    """Nearest saved centroid of the latest run per job.

    Distance over the 12 unscaled features, class included; ties by lowest
    cluster id, then lowest class.  Non-finite distances never win; without a
    finite one the job gets cluster 0 and null class and distance.  A saved
    run is a handful of vectors per cluster, shipped to tasks as arrays of at
    most :data:`MAX_SEEDS` vectors, split by cluster id when a run has more
    clusters than one array holds.
    """
    latest = latest_run_vectors(vectors).select(
        "cluster_id",
        F.col("job_class").alias("centroid_class"),
        *MEASURES,
        F.col("job_class").cast("double").alias("job_class"),
    )
    # Cluster ids may have gaps of any width, so the bounds come from the ids themselves.
    ids = sorted(r.cluster_id for r in latest.select("cluster_id").distinct().collect())  # a row a cluster
    bounds = ids[::CLUSTERS_PER_ARRAY] or [0]
    n = len(bounds)
    extra = ("centroid_class",)
    out, bests = profiles, []
    for i in range(n):
        part = latest
        if i > 0:
            part = part.filter(F.col("cluster_id") >= bounds[i])
        if i < n - 1:
            part = part.filter(F.col("cluster_id") < bounds[i + 1])
        name = f"_saved_{i}"
        out = out.withColumn(name, centroid_array(part, FEATURES, extra=extra, max_rows=MAX_SEEDS))
        bests.append(F.array_min(_finite_scores(_scored(F.col(name), FEATURES, extra=extra))))
    best = bests[0] if n == 1 else F.array_min(F.array(*bests))
    return out.select(
        "job_id",
        F.coalesce(best["cluster_id"], F.lit(0)).cast("int").alias("cluster_id"),
        best["centroid_class"].cast("int").alias("centroid_class"),
        best["distance"].alias("distance"),
    )


def centroid_drift_between_runs(vectors: DataFrame) -> DataFrame:
    """Distance each (cluster, class) centroid moved since the run just before.

    Runs are ordered by name; the run list is one row per saved run, so the
    ordering window is tiny.  Pairs missing from either run give no row.
    """
    runs = vectors.select("run").distinct()
    prev = runs.select("run", F.lag("run").over(Window.orderBy("run")).alias("previous_run")).filter(
        F.col("previous_run").isNotNull()
    )
    cur = vectors.join(prev, "run")
    old = vectors.select(
        F.col("run").alias("previous_run"),
        "cluster_id",
        "job_class",
        *[F.col(f).alias(f"_prev_{f}") for f in MEASURES],
    )
    joined = cur.join(old, ["previous_run", "cluster_id", "job_class"])
    drift = euclidean_distance([(F.col(f), F.col(f"_prev_{f}")) for f in MEASURES])
    return joined.select("run", "previous_run", "cluster_id", "job_class", drift.alias("drift"))


def centroid_drift_from_saved(centroids: DataFrame, vectors: DataFrame) -> DataFrame:
    """Distance between each current (cluster, class) centroid and the same
    pair in the latest saved run, over duration and the ten metrics.

    Both sides hold a few rows per cluster; pairs missing from either side
    give no row, and a NaN on either side gives NaN.
    """
    latest = latest_run_vectors(vectors).select(
        "run", "cluster_id", "job_class", *[F.col(f).alias(f"_saved_{f}") for f in MEASURES]
    )
    joined = centroids.join(latest, ["cluster_id", "job_class"])
    drift = euclidean_distance([(F.col(f), F.col(f"_saved_{f}")) for f in MEASURES])
    return joined.select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.col("job_class").cast("int").alias("job_class"),
        "n_jobs",
        F.col("run").alias("saved_run"),
        drift.alias("drift"),
    )
