"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks come from k-means by balls.  An entry's ball holds the parts assigned to it;
its neighbours are the entries at most twice the ball's radius away.  A part nearer to
its entry than half the way to any neighbour lies in the stable core and needs no other
distance.  The rest lie in rings: a part at distance d is compared only with entries
within 2 d of its own.  All values are integers, so every comparison is exact.

Rows with a vector that is null, holds null or non-finite components, or has another
length than most are left out.  Repeated rows each get their code.  An empty table gives
no codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadprism.session import materialize

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are compared in steps of one in so many.
SCALE = 1024


class Balls:
    """One part's codebook, with its entries' distances to each other (all squared)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = self._distances(entries, entries)
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, 1)

    @staticmethod
    def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T

    def nearest(self, x: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and its distance for each part, given the entries they had last."""
        best, error = last.copy(), ((x - self.entries[last]) ** 2).sum(axis=1)
        by_ball = np.argsort(last, kind="stable")
        balls, starts = np.unique(last[by_ball], return_index=True)
        for ball, members in zip(balls, np.split(by_ball, starts[1:]), strict=True):
            radius = error[members].max()
            neighbours = self.order[ball, : np.searchsorted(self.gaps[ball], 4 * radius, "right")]
            within = np.searchsorted(self.gaps[ball], 4 * error[members], "right")
            inner = 1
            while inner < len(neighbours):
                ring = members[(within > inner) & (within <= 2 * inner)]
                inner *= 2
                if len(ring):
                    near = neighbours[:inner]
                    distances = self._distances(x[ring], self.entries[near])
                    error[ring] = distances.min(axis=1)
                    best[ring] = np.where(distances == error[ring, None], near, len(self.entries)).min(axis=1)
        return best, error


def _assigned(state: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``state`` with the code and error that the codebooks give each vector."""
    schema = state.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balls = [Balls(entries) for entries in codebooks]
        for batch in batches:
            if batch.num_rows:
                parts, last = _arrays(batch)
                found = [b.nearest(parts[:, k], last[:, k]) for k, b in enumerate(balls)]
                codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
                error = sum(f[1] for f in found).astype(np.int64)
                new = {"code": pa.array([c.tobytes() for c in codes], pa.binary()), "error": pa.array(error)}
                columns = [new.get(name, batch.column(name)) for name in batch.schema.names]
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return state.mapInArrow(run, schema)


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Parts (rows x PARTS x components) and codes (rows x PARTS) of a batch."""
    parts = batch.column("steps").flatten().to_numpy().astype(float).reshape(batch.num_rows, PARTS, -1)
    if 4 * parts.shape[2] * np.abs(parts).max(initial=0) ** 2 >= 1 << 53:
        raise ValueError("vector components are too large to compare exactly")
    codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8)
    return parts, codes.reshape(-1, PARTS).astype(int)


def _moved(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of their parts; unused ones stay."""
    size = codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS, codebooks.shape[1], size + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                parts, codes = _arrays(batch)
                for k in range(PARTS):
                    np.add.at(sums[k], codes[:, k], np.hstack([parts[:, k], np.ones((len(parts), 1))]).astype(np.int64))
        part, entry = np.nonzero(sums[:, :, -1])
        rows = pa.array(list(sums[part, entry]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), rows], ["part", "entry", "sums"])

    partial = state.select("steps", "code").mapInArrow(run, "part long, entry long, sums array<long>")
    total = F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(size + 1)])
    moved = codebooks.copy()
    for r in partial.groupBy("part", "entry").agg(total.alias("sums")).collect():  # an entry a row
        moved[r.part, r.entry] = [s // r.sums[-1] for s in r.sums[:-1]]
    return moved


def encode_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of each vector, and the codebooks
    (PARTS x entries x components).

    ``code`` has a byte for each part; ``error`` is the squared distance between the
    vector and what its code stands for, in steps.
    """
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("vector") > 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = usual.n if usual else PARTS
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    steps = F.transform("vector", lambda x: F.floor(x * SCALE).cast("int"))
    blank = F.lit(bytes(PARTS)).alias("code")
    state = rows.filter(F.size("vector") == length).select("vec_id", "label", steps.alias("steps"), blank, F.lit(0).cast("long").alias("error"))
    state = materialize(state, "vector_steps")
    first = state.orderBy("vec_id", "steps").select("steps").limit(ENTRIES).collect()
    codebooks = np.array([r.steps for r in first], float).reshape(len(first), PARTS, length // PARTS).transpose(1, 0, 2)
    for _ in range(ROUNDS if first else 0):
        state = materialize(_assigned(state, codebooks), "vector_codes")
        codebooks = _moved(state, codebooks)
    if first:
        state = materialize(_assigned(state, codebooks), "vector_codes")
    return state.select("vec_id", "label", "code", "error"), codebooks.astype(np.int64)
