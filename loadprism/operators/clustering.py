"""One class-stratified k-means step: sample seeds, assign, summarise.

Seeds are k jobs (k is a small parameter), so they travel to every task as one
array produced by a scalar subquery: assignment is then a narrow projection over
the jobs -- no join, no shuffle of the jobs, and no pair rows unless a caller
asks for every distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadprism.functions.columns import distance_to_struct, is_finite
from loadprism.schema import DEFAULT_K, DEFAULT_SEED, FEATURES, METRICS

# Centroids travel to the tasks in arrays of at most this many entries; more
# seeds are split over several arrays, each checked for size when it is built.
MAX_SEEDS = 4096


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")


def seed_order(seed: int) -> list[Column]:
    """Reproducible sample order: MD5 hex of ``'{seed}:' || job_id``, then job_id."""
    return [F.md5(F.concat(F.lit(f"{seed}:"), F.col("job_id").cast("string"))), F.col("job_id")]


def seed_jobs(profiles: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """The first k jobs in :func:`seed_order`, with 0-based ``cluster_id``.

    ``orderBy(...).limit(k)`` plans as a top-k per task (TakeOrderedAndProject),
    never a global sort; with fewer than k jobs every job is a seed.
    """
    _check_k(k)
    order = seed_order(seed)
    top = profiles.select("job_id", *FEATURES).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        (F.row_number().over(w) - 1).cast("int").alias("cluster_id"),
        "job_id",
        *FEATURES,
    )


def bounded_array(rows: Column, max_rows: int, what: str) -> Column:
    """``rows`` (an array built by ``collect_list``), failing the query when it
    holds more than ``max_rows`` entries: the array ships with every task."""
    return F.when(F.size(rows) <= F.lit(max_rows), rows).otherwise(
        F.raise_error(F.lit(f"more than {max_rows} {what}: too many to ship with every task"))
    )


def centroid_array(
    centroids: DataFrame,
    features: Sequence[str] = FEATURES,
    extra: Sequence[str] = (),
    max_rows: int = MAX_SEEDS,
) -> Column:
    """All centroid rows as one sorted array of structs, as a scalar subquery.

    The centroid table is small by construction (k rows, or a few per cluster)
    and its size is checked when the array is built, so the array is computed
    once and shipped with the tasks.
    """
    fields = [F.col("cluster_id"), *[F.col(c) for c in extra], *[F.col(f).cast("double").alias(f) for f in features]]
    rows = F.sort_array(F.collect_list(F.struct(*fields)))
    return centroids.select(bounded_array(rows, max_rows, "centroids").alias("centroids")).scalar()


def _scored(centroids: Column, features: Sequence[str], extra: Sequence[str] = ()) -> Column:
    dist = distance_to_struct(features)
    return F.transform(
        centroids,
        lambda c: F.struct(
            dist(c).alias("distance"),
            c["cluster_id"].alias("cluster_id"),
            *[c[e].alias(e) for e in extra],
        ),
    )


def _finite_scores(scores: Column) -> Column:
    return F.filter(scores, lambda s: is_finite(s["distance"]))


def with_centroids(profiles: DataFrame, centroids: Column) -> DataFrame:
    """Attach the centroid array as column ``_centroids`` (higher-order
    functions cannot hold a subquery, so the array is projected first)."""
    return profiles.withColumn("_centroids", centroids)


def _with_seed_arrays(
    profiles: DataFrame, seeds: DataFrame, features: Sequence[str], max_seeds: int
) -> tuple[DataFrame, list[Column]]:
    """Attach the seeds as arrays of at most :data:`MAX_SEEDS` entries each,
    by cluster id range; the last range is open, so seeds beyond ``max_seeds``
    fail the size check instead of being left out."""
    n = max(1, -(-max_seeds // MAX_SEEDS))
    cid = F.col("cluster_id")
    out, cols = profiles, []
    for i in range(n):
        part = seeds
        if i > 0:
            part = part.filter(cid >= i * MAX_SEEDS)
        if i < n - 1:
            part = part.filter(cid < (i + 1) * MAX_SEEDS)
        name = f"_centroids_{i}"
        out = out.withColumn(name, centroid_array(part, features, max_rows=MAX_SEEDS))
        cols.append(F.col(name))
    return out, cols


def _nearest_of(arrays: Sequence[Column], features: Sequence[str]) -> Column:
    """Nearest finite centroid over several arrays (null when none is finite)."""
    bests = [F.array_min(_finite_scores(_scored(a, features))) for a in arrays]
    return bests[0] if len(bests) == 1 else F.array_min(F.array(*bests))


def centroid_distances(
    profiles: DataFrame, seeds: DataFrame, features: Sequence[str] = FEATURES, max_seeds: int = MAX_SEEDS
) -> DataFrame:
    """Every (job, seed) pair with the Euclidean distance over the features.

    Rows are jobs times seeds; NaN on either side gives NaN.
    """
    with_arrays, arrays = _with_seed_arrays(profiles, seeds, features, max_seeds)
    scores = F.concat(*[_scored(a, features) for a in arrays]) if len(arrays) > 1 else _scored(arrays[0], features)
    return with_arrays.select("job_id", F.inline(scores)).select(
        "job_id", F.col("cluster_id").cast("int").alias("cluster_id"), "distance"
    )


def assign_clusters(
    profiles: DataFrame, seeds: DataFrame, features: Sequence[str] = FEATURES, max_seeds: int = MAX_SEEDS
) -> DataFrame:
    """Each job's nearest seed: the profile columns plus ``cluster_id`` and
    ``distance``.

    Ties go to the lowest cluster id; NaN and infinite distances never win, and
    a job without a finite distance goes to cluster 0 with a null distance.
    ``max_seeds`` above :data:`MAX_SEEDS` splits the seeds over several arrays.
    """
    with_arrays, arrays = _with_seed_arrays(profiles, seeds, features, max_seeds)
    return _assigned(with_arrays, profiles.columns, _nearest_of(arrays, features))


def _assigned(df: DataFrame, columns: Sequence[str], best: Column) -> DataFrame:
    return df.withColumn("_best", best).select(
        *columns,
        F.coalesce(F.col("_best.cluster_id"), F.lit(0)).cast("int").alias("cluster_id"),
        F.col("_best.distance").alias("distance"),
    )


def assign_to_centroids(profiles: DataFrame, centroids: Column, features: Sequence[str] = FEATURES) -> DataFrame:
    """Nearest centroid from an array of ``struct(cluster_id, features...)``."""
    return _assigned(with_centroids(profiles, centroids), profiles.columns, _nearest_of([F.col("_centroids")], features))


def nearest_seed_margin(
    profiles: DataFrame, seeds: DataFrame, features: Sequence[str] = FEATURES, max_seeds: int = MAX_SEEDS
) -> DataFrame:
    """Nearest and second-nearest seed per job and the gap between them."""
    with_arrays, arrays = _with_seed_arrays(profiles, seeds, features, max_seeds)
    scored = [_finite_scores(_scored(a, features)) for a in arrays]
    ranked = F.array_sort(F.concat(*scored) if len(scored) > 1 else scored[0])
    first, second = F.get(ranked, 0), F.get(ranked, 1)
    return with_arrays.select(
        "job_id",
        F.coalesce(first["cluster_id"], F.lit(0)).cast("int").alias("cluster_id"),
        first["distance"].alias("distance"),
        second["cluster_id"].cast("int").alias("second_cluster_id"),
        second["distance"].alias("second_distance"),
        (second["distance"] - first["distance"]).alias("margin"),
    )


def class_centroids(assignments: DataFrame) -> DataFrame:
    """Mean duration and metrics per (cluster, class) holding at least one job.

    A partial average per task, so at most a few rows per cluster leave each task.
    """
    return assignments.groupBy("cluster_id", "job_class").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.avg("duration").alias("duration"),
        *[F.avg(m).alias(m) for m in METRICS],
    )


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    """The features as one ``array<double>`` (the class as a double)."""
    return F.array(*[F.col(f).cast("double") for f in features])


def cluster_sizes(seeds: DataFrame, assignments: DataFrame) -> DataFrame:
    """Jobs per seed, empty clusters included, with share of all jobs.

    Both sides have at most k rows (one per seed or cluster id), so the join
    and the total over them stay tiny.
    """
    counts = assignments.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_jobs"))
    joined = seeds.select("cluster_id", F.col("job_id").alias("seed_job_id")).join(
        F.broadcast(counts), "cluster_id", "left"
    )
    n = F.coalesce(F.col("n_jobs"), F.lit(0)).cast("bigint")
    total = F.sum(n).over(Window.partitionBy())
    return joined.select(
        "cluster_id",
        "seed_job_id",
        n.alias("n_jobs"),
        (n / total).cast("double").alias("share"),
    )


def cluster_statistics(assignments: DataFrame) -> DataFrame:
    """Size and spread around the seed per non-empty cluster.

    Jobs with a null distance count in ``n_jobs`` only.
    """
    d = F.col("distance")
    return assignments.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.sum(d * d).alias("sse"),
        F.avg(d).alias("mean_distance"),
        F.max(d).alias("max_distance"),
    )
