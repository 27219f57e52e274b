"""K-means for several cluster counts at once, to choose how many clusters a workload needs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadprism.functions.columns import is_finite
from loadprism.operators.clustering import seed_order
from loadprism.operators.kmeans import MAX_PASSES
from loadprism.schema import DEFAULT_SEED, FEATURES
from loadprism.session import materialize

COUNTS = (6, 12, 18, 24, 30)
#: Duration and the ten metrics; the class is a label, not a measure.
MEASURES = FEATURES[:-1]


def scaled_measures(profiles: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """``job_id`` and the measures as logarithms with mean 0 and standard deviation 1.

    Jobs with a non-finite measure are left out; a measure that never varies is 0.
    """
    finite = F.lit(True)
    for m in measures:
        finite &= is_finite(F.col(m))
    logs = [F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))).alias(m) for m in measures]
    jobs = materialize(profiles.filter(finite).select("job_id", *logs), "job_measures")
    figures = [f(m).alias(f"{name}_{m}") for m in measures for name, f in (("mean", F.avg), ("deviation", F.stddev_pop))]
    found = jobs.agg(*figures).first()

    def scaled(m: str) -> Column:
        mean, deviation = found[f"mean_{m}"], found[f"deviation_{m}"]
        return (F.col(m) - mean) / deviation if deviation else F.lit(0.0)

    return jobs.select("job_id", *[scaled(m).alias(m) for m in measures])


@dataclass
class _Run:
    """K-means with one cluster count."""

    centroids: np.ndarray
    members: dict[int, tuple[int, int]] = field(default_factory=dict)
    sse: float = 0.0
    done: bool = False


def _cluster_sums(jobs: DataFrame, centroids: dict[int, np.ndarray]) -> DataFrame:
    """Per cluster count and cluster: jobs, a hash over their ids, squared distances and summed
    measures, from one scan; a task returns at most a row for each cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                ids, *columns = (c.to_numpy() for c in part.columns)
                measures = np.stack(columns, axis=1)
                for k, centres in centroids.items():
                    squares = ((measures[:, None] - centres) ** 2).sum(axis=2)
                    nearest = squares.argmin(axis=1)  # the lowest id wins ties
                    for cluster in np.unique(nearest):
                        at = nearest == cluster
                        figures = (int(at.sum()), int(np.bitwise_xor.reduce(ids[at])), float(squares[at, cluster].sum()))
                        parts.append((k, int(cluster), *figures, measures[at].sum(axis=0)))
        frame = pd.DataFrame(parts, columns=["k", "cluster_id", "n", "members", "sse", "sums"])
        whole = frame.groupby(["k", "cluster_id"], as_index=False).agg(
            {"n": "sum", "members": np.bitwise_xor.reduce, "sse": "sum", "sums": lambda s: np.sum(np.stack(s), axis=0)}
        )
        if len(whole):
            yield pa.RecordBatch.from_pandas(whole.astype({"k": "int32", "cluster_id": "int32"}), preserve_index=False)

    sums = jobs.mapInArrow(run, "k int, cluster_id int, n long, members long, sse double, sums array<double>")
    return sums.groupBy("k", "cluster_id").agg(
        F.sum("n").alias("n"),
        F.bit_xor("members").alias("members"),
        F.sum("sse").alias("sse"),
        F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(len(MEASURES))]).alias("sums"),
    )


def cluster_count_sweep(
    profiles: DataFrame, counts: Sequence[int] = COUNTS, seed: int = DEFAULT_SEED, max_passes: int = MAX_PASSES
) -> DataFrame:
    """``k, n_jobs, n_clusters, sse, explained`` for each cluster count.

    Each k-means starts from the first k jobs in seed order and runs until no job changes
    cluster.  A pass reads the jobs once for all counts that still change.
    """
    scaled = materialize(scaled_measures(profiles), "scaled_jobs")
    squares = sum((F.col(m) * F.col(m) for m in MEASURES), F.lit(0.0))
    n_jobs, total = scaled.agg(F.count(F.lit(1)), F.sum(squares)).first()
    seeds = np.array(scaled.orderBy(*seed_order(seed)).select(*MEASURES).limit(max(counts)).collect(), float)
    runs = {k: _Run(seeds[:k], done=not n_jobs) for k in counts}
    jobs = scaled.select(F.xxhash64("job_id").alias("id"), *MEASURES)
    for _ in range(max_passes):
        active = {k: run.centroids.copy() for k, run in runs.items() if not run.done}
        if not active:
            break
        found = _cluster_sums(jobs, active).collect()  # a row a cluster
        for k in active:
            run, rows = runs[k], [r for r in found if r.k == k]
            members = {r.cluster_id: (r.n, r.members) for r in rows}
            run.done, run.members, run.sse = members == run.members, members, sum(r.sse for r in rows)
            run.centroids = active[k].copy()
            for r in rows:
                run.centroids[r.cluster_id] = np.array(r.sums) / r.n
    rows = [(k, n_jobs, len(run.members), float(run.sse), 1 - run.sse / total if total else None) for k, run in runs.items()]
    return profiles.sparkSession.createDataFrame(rows, "k int, n_jobs long, n_clusters int, sse double, explained double")
