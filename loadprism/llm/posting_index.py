"""Nearest neighbours by inner product from balanced posting lists.

Balanced k-means on a bounded sample gives the lists' centroids.  Every vector
is posted to its nearest list and, near a boundary, to others almost as near.  A
small graph over the centroids, held in memory, finds a vector's nearest lists;
a query reads those whose distance is within a ratio of the nearest one's, up to
a number that does not grow with the table, and more only where they hold too few
vectors.

Inner product becomes distance by one more coordinate that gives all vectors the
same length.  Vectors that are null, zero, of another length than most, or that
hold null or non-finite components take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadprism.session import materialize

PER_LIST = 500
MAX_LISTS = 4_096
SAMPLE_PER_LIST = 20
#: A vector is posted to lists at most this much farther than the nearest, and to so many at most.
POST_RATIO, MAX_POSTS = 1.1, 4
#: A query reads lists at most this much farther than the nearest, and so many at least and at most.
READ_RATIO, MIN_READS, MAX_READS = 1.18, 4, 16
#: Rows of a list, and queries to it, that one task takes at once; longer ones are dealt to several.
SHARD = 20_000


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    squares = (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T
    return np.sqrt(np.maximum(squares, 0))


def balanced_centroids(sample: np.ndarray, lists: int, passes: int = 10) -> np.ndarray:
    """Centroids of k-means in which a list costs more the fuller it is."""
    random = np.random.default_rng(5)
    centroids = sample[random.choice(len(sample), lists, replace=False)].copy()
    sizes = np.zeros(lists)
    for _ in range(passes):
        nearest = np.empty(len(sample), int)
        for start in range(0, len(sample), 4096):
            far = _distances(sample[start : start + 4096], centroids)
            nearest[start : start + 4096] = (far + 0.1 * far.mean() * sizes * lists / len(sample)).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=lists)
        order = np.argsort(nearest, kind="stable")
        used = np.flatnonzero(sizes)
        starts = np.cumsum(sizes) - sizes
        centroids[used] = np.add.reduceat(sample[order], starts[used]) / sizes[used, None]
    return centroids


class CentroidGraph:
    """Finds the centroids nearest to a vector by walking from neighbour to neighbour."""

    def __init__(self, centroids: np.ndarray, near: int = 12, far: int = 4):
        self.centroids, n = centroids, len(centroids)
        random = np.random.default_rng(3)
        order = np.concatenate(
            [_distances(centroids[i : i + 512], centroids).argsort(axis=1)[:, : near + 1] for i in range(0, n, 512)]
        )
        self.links = np.hstack([order, random.integers(0, n, (n, far))])  # far links join distant groups
        self.entries = random.permutation(n)[: max(8, int(2 * n**0.5))]

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each vector, nearest first, and their distances.

        Every step walks on from the four nearest centroids of each vector not yet left.
        """
        n = len(self.centroids)
        width = min(width, n)
        met = np.zeros((len(vectors), n), np.int32)  # the number of the pair that met a centroid first
        met[:, self.entries] = -1
        nodes = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        distance = _distances(vectors, self.centroids[self.entries])
        left = np.zeros(nodes.shape, bool)
        while True:
            order = distance.argsort(axis=1)[:, :width]
            nodes, distance, left = (np.take_along_axis(a, order, 1) for a in (nodes, distance, left))
            step = ~left & np.isfinite(distance)
            step &= step.cumsum(axis=1) <= 4
            row, at = np.nonzero(step)
            if not len(row):
                return nodes, distance
            left |= step
            to, row = self.links[nodes[row, at]].ravel(), np.repeat(row, self.links.shape[1])
            new = met[row, to] == 0
            row, to = row[new], to[new]
            pair = np.arange(1, len(row) + 1)
            met[row, to] = pair
            first = met[row, to] == pair  # two centroids may lead to the same one
            row, to = row[first], to[first]
            nth = np.arange(len(row)) - np.searchsorted(row, row)
            more = (len(vectors), nth.max(initial=-1) + 1)
            added, far = np.zeros(more, nodes.dtype), np.full(more, np.inf, distance.dtype)
            added[row, nth] = to
            far[row, nth] = np.sqrt(((self.centroids[to] - vectors[row]) ** 2).sum(axis=1))
            nodes, distance = np.hstack([nodes, added]), np.hstack([distance, far])
            left = np.hstack([left, np.zeros(more, bool)])


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(``vec_id``, ``vector`` of doubles) of the rows that take part."""
    rows = table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (usual.n if usual else 0))


def nearest_neighbours(
    table: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products found for
    every row that meets the SQL condition ``is_query`` on ``vec_id``, against all
    other rows; ties go to the smaller ``vec_id``."""
    rows = usable_vectors(table, id_col, vector_col)
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    size = rows.agg(F.count("*").alias("n"), F.max(norm).alias("longest")).first()
    lists = min(MAX_LISTS, -(-size.n // PER_LIST)) or 1
    longest = size.longest or 0.0

    def lifted(vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]]).astype(np.float32)

    share = SAMPLE_PER_LIST * lists / max(size.n, 1)
    drawn = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share * (1 << 30)).orderBy("vec_id")
    sample = drawn.select("vector").limit(2 * SAMPLE_PER_LIST * lists).toArrow().column(0).combine_chunks()
    empty = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        if not size.n:
            return table.sparkSession.createDataFrame([], empty)
        sample = rows.select("vector").limit(1).toArrow().column(0).combine_chunks()
    known = lifted(sample.flatten().to_numpy().reshape(len(sample), -1))
    graph = CentroidGraph(balanced_centroids(known, min(lists, len(known))))

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                yield part, part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)

    def repeated(part: pa.RecordBatch, keep: np.ndarray, lists: np.ndarray) -> pa.RecordBatch:
        row, at = np.nonzero(keep)
        arrays = [pa.array(lists[row, at].astype(np.int32)), pa.array(at == 0), *(c.take(pa.array(row)) for c in part.columns)]
        return pa.RecordBatch.from_arrays(arrays, ["list", "nearest", "vec_id", "vector"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in batches_of(batches):
            found, distance = graph.search(lifted(vectors), 16)
            keep = distance <= POST_RATIO * distance[:, :1]
            keep[:, MAX_POSTS:] = False
            keep[:, 0] = True
            yield repeated(part, keep, found)

    schema = "list int, nearest boolean, vec_id long, vector array<double>"
    source = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    posts = materialize(source.mapInArrow(post, schema), "posting_lists")
    counts = posts.groupBy("list").agg(F.count("*").alias("n"), F.count_if("nearest").alias("own")).collect()  # a row a list
    own = np.zeros(len(graph.centroids), int)
    for r in counts:
        own[r.list] = r.own

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in batches_of(batches):
            queries = np.hstack([vectors, np.zeros((len(vectors), 1))]).astype(np.float32)
            found, distance = graph.search(queries, MAX_READS)
            before = np.cumsum(own[found], axis=1) - own[found]
            short = before[:, -1] + own[found[:, -1]] <= 2 * k
            if short.any():  # the lists found hold too few vectors: rank all lists
                found = _distances(queries, graph.centroids).argsort(axis=1)
                distance = _distances(queries, graph.centroids)[np.arange(len(queries))[:, None], found]
                before = np.cumsum(own[found], axis=1) - own[found]
            keep = distance <= READ_RATIO * distance[:, :1]
            keep[:, :MIN_READS] = True
            keep[:, MAX_READS:] = False
            keep |= before <= 2 * k
            yield repeated(part, keep, found)

    asked = materialize(source.filter(is_query).mapInArrow(read, schema), "list_queries")
    reads = asked.groupBy("list").agg(F.count("*").alias("n")).collect()  # a row a list

    def dealt(side: DataFrame, own_sizes: list, own_part: str, other_sizes: list, other_part: str) -> DataFrame:
        """The rows of one side, each in one part of its list, for every part of the other side."""
        own_parts, other_parts = (
            F.coalesce(*[F.when(F.col("list") == r.list, -(-r.n // SHARD)) for r in sizes if r.n > SHARD], F.lit(1))
            for sizes in (own_sizes, other_sizes)
        )
        part = F.pmod(F.xxhash64("vec_id"), own_parts).cast("int").alias(own_part)
        others = F.explode(F.sequence(F.lit(0), (other_parts - 1).cast("int"))).alias(other_part)
        return side.select("list", part, others, "vec_id", "vector")

    kept = dealt(posts, counts, "shard", reads, "share")
    asked = dealt(asked, reads, "share", counts, "shard")

    def search(queries: pd.DataFrame, posted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(posted):
            vectors, ids = np.stack(posted.vector), posted.vec_id.to_numpy()
            for start in range(0, len(queries), 256):
                part = queries.iloc[start : start + 256]
                asked, own_ids = np.stack(part.vector), part.vec_id.to_numpy()
                scores = np.where(ids == own_ids[:, None], -np.inf, asked @ vectors.T)
                least = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                q, v = np.nonzero((scores >= least[:, None] - 1e-9 * (1 + abs(least[:, None]))) & np.isfinite(scores))
                exact = np.einsum("ij,ij->i", asked[q], vectors[v])  # alike for equal vectors, so that ties hold
                order = np.lexsort((ids[v], -exact, q))
                nth = np.arange(len(order)) - np.searchsorted(q[order], q[order])
                order = order[nth < k]
                found.append(pd.DataFrame({"query_id": own_ids[q[order]], "vec_id": ids[v[order]], "score": exact[order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    pairs = asked.groupBy("list", "shard", "share").cogroup(kept.groupBy("list", "shard", "share"))
    near = pairs.applyInPandas(search, "query_id long, vec_id long, score double")
    near = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
