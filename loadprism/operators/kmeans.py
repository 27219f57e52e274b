"""Iterated k-means from the sampled seeds until assignments stop changing.

The centroids are k rows of 12 doubles: each pass ships them to the tasks as
one array (a scalar subquery over k rows) and brings back one partial sum per
(task, cluster), so the only data crossing the driver is k centroid rows per
pass.  The jobs are read from a checkpointed copy, so the lineage does not grow
with the passes, and the per-pass expressions are built once and reused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadprism.functions.columns import is_finite
from loadprism.operators.clustering import _check_k, _nearest_of, _with_seed_arrays, seed_jobs
from loadprism.schema import DEFAULT_K, DEFAULT_SEED, FEATURES
from loadprism.session import materialize

MAX_PASSES = 20

Centroids = list[tuple[int, list[float]]]


def _with_centroids(jobs: DataFrame, centroids: Centroids, features: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """Attach the k centroids as array columns (scalar subqueries over k rows).

    Passing them as data rather than as constants keeps the generated code
    the same from pass to pass, so it is compiled once; the column names stay
    the same too, so the per-pass expressions are built once.
    """
    schema = T.StructType(
        [T.StructField("cluster_id", T.IntegerType())] + [T.StructField(f, T.DoubleType()) for f in features]
    )
    rows = [(cid, *[float(v) for v in vec]) for cid, vec in centroids]
    table = jobs.sparkSession.createDataFrame(rows, schema)
    return _with_seed_arrays(jobs, table, features, max(len(centroids), 1))


def _reliable(df: DataFrame) -> DataFrame:
    """Cut lineage: a Parquet copy under the cluster's shared checkpoint folder."""
    return materialize(df, "kmeans-jobs")


def kmeans(
    profiles: DataFrame,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    max_passes: int = MAX_PASSES,
    features: Sequence[str] = FEATURES,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means from :func:`seed_jobs`; returns (centroids, assignments).

    Each pass assigns every job to its nearest centroid (lowest id on ties,
    non-finite distances never win, all non-finite gives cluster 0), then moves
    each centroid to the mean of its jobs, leaving out jobs with a non-finite
    feature; a centroid without such jobs keeps its value.  Stops when no job
    changes cluster or after ``max_passes`` assignment passes.

    The centroid table has columns cluster_id, n_jobs (final assignment),
    passes and the features; assignments has job_id, cluster_id and the
    distance to the centroid used in the final pass (null if not finite).
    """
    _check_k(k)
    spark = profiles.sparkSession
    jobs = _reliable(profiles.select("job_id", *[F.col(f).cast("double").alias(f) for f in features]))
    seeds = seed_jobs(jobs, k, seed).collect()  # at most k rows
    centroids: Centroids = [(int(r["cluster_id"]), [float(r[f]) for f in features]) for r in seeds]

    finite_row = F.lit(True)
    for f in features:
        finite_row = finite_row & is_finite(F.col(f))
    _, arrays = _with_centroids(jobs, centroids, features)
    best = _nearest_of(arrays, features)
    # Built once: only the centroid arrays change from pass to pass.
    pass_columns = [
        F.coalesce(best["cluster_id"], F.lit(0)).alias("cluster_id"),
        F.xxhash64("job_id").alias("_h1"),
        F.xxhash64(F.lit("member"), "job_id").alias("_h2"),
        finite_row.alias("ok"),
        *features,
    ]
    pass_aggregates = [
        F.count(F.lit(1)).alias("n_jobs"),
        F.bit_xor("_h1").alias("_h1"),
        F.bit_xor("_h2").alias("_h2"),
        F.sum(F.col("ok").cast("int")).alias("n_ok"),
        *[F.sum(F.when(F.col("ok"), F.col(f))).alias(f) for f in features],
    ]

    # A pass changes no assignment exactly when every cluster keeps the same
    # member set; members (one row per job) are compared by count and two
    # 64-bit XOR fingerprints of their job ids, so a pass needs one
    # aggregation and no second assignment.
    fingerprint: dict[int, tuple] | None = None
    passes = 0
    while True:
        passes += 1
        stats = (
            _with_centroids(jobs, centroids, features)[0]
            .select(*pass_columns)
            .groupBy("cluster_id")
            .agg(*pass_aggregates)
            .collect()  # at most k rows
        )
        by_id = {int(r["cluster_id"]): r for r in stats}
        current = {cid: (int(r["n_jobs"]), r["_h1"], r["_h2"]) for cid, r in by_id.items()}
        moved: Centroids = []
        for cid, vec in centroids:
            r = by_id.get(cid)
            if r is not None and r["n_ok"]:
                moved.append((cid, [float(r[f]) / r["n_ok"] for f in features]))
            else:
                moved.append((cid, vec))
        used = centroids
        unchanged = fingerprint is not None and fingerprint == current
        fingerprint, centroids = current, moved
        if unchanged or passes >= max_passes:
            break

    sizes = {cid: n for cid, (n, _, _) in fingerprint.items()}
    schema = T.StructType(
        [
            T.StructField("cluster_id", T.IntegerType()),
            T.StructField("n_jobs", T.LongType()),
            T.StructField("passes", T.IntegerType()),
        ]
        + [T.StructField(f, T.DoubleType()) for f in features]
    )
    rows = [(cid, sizes.get(cid, 0), passes, *vec) for cid, vec in centroids]
    final_centroids = spark.createDataFrame(rows, schema)
    assignments = _with_centroids(jobs, used, features)[0].select(
        "job_id",
        F.coalesce(best["cluster_id"], F.lit(0)).cast("int").alias("cluster_id"),
        best["distance"].alias("distance"),
    )
    return final_centroids, assignments
