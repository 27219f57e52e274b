"""Text quality by naive Bayes support vectors.

A document's n-gram indicators are scaled by the log ratio of how often each
n-gram occurs in good and in poor documents; a linear hinge-loss model is fitted
on the scaled indicators.  N-grams are of characters, plus runs of one repeated
word of any wording.  At most ``MAX_TRAINING`` labelled documents are used, drawn
by a hash of the document id.

Null and empty texts have no n-grams and score 0.  Without labels of both kinds
every other text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loadprism.llm.linear_svm import fit_hinge, hashed_ngrams, sigmoid
from loadprism.llm.text_encoder import slices

MAX_TRAINING = 3_000
BITS = 13
LONGEST = 3
#: The last indicators say that some word stands so many times in a row.
RUNS = (3, 5, 8)
SIZE = (1 << BITS) + len(RUNS)


def indicators(text: str) -> np.ndarray:
    """Which of the ``SIZE`` n-grams the text holds."""
    found = np.zeros(SIZE, bool)
    found[hashed_ngrams(text, LONGEST, BITS)] = True
    words = text.split()
    if any(a == b for a, b in zip(words, words[2:], strict=False)):
        longest = max(sum(1 for _ in run) for _, run in groupby(words))
        found[1 << BITS :] = [longest >= n for n in RUNS]
    return found


class QualityModel:
    """Scores texts from 0 (poor) to 1 (good)."""

    def __init__(self, rows: np.ndarray, good: np.ndarray):
        with_good, with_poor = rows[good].sum(axis=0) + 1.0, rows[~good].sum(axis=0) + 1.0
        ratio = np.log(with_good / with_good.sum()) - np.log(with_poor / with_poor.sum())
        self.scale = ratio.astype(np.float32)
        scaled = self._scaled(rows)
        self.weights = fit_hinge(np.hstack([scaled, np.ones((len(scaled), 1), scaled.dtype)]), good)

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        scaled = rows * self.scale
        return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str]) -> np.ndarray:
        rows = self._scaled(np.stack([indicators(t) for t in texts]))
        scores = sigmoid(3 * (rows @ self.weights[:-1] + self.weights[-1]))
        return np.where([bool(t) for t in texts], scores, 0.0)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on the texts of (``doc_id``, ``text``) rows that (``doc_id``, ``quality``) rows
    label; None unless both labels occur.

    The labels to learn from are drawn before they meet the texts, so that only the few
    drawn ones travel to the documents.
    """
    usable = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    counts = {r.quality: r["count"] for r in usable.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return None
    share = F.coalesce(*[F.when(F.col("quality") == k, F.lit(MAX_TRAINING / 2 / n)) for k, n in counts.items()])
    drawn = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    drawn = docs.select("doc_id", "text").filter(F.length("text") > 0).join(F.broadcast(drawn), "doc_id").select("quality", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in slices(batches):
            rows = [np.packbits(indicators(t)).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(rows, pa.binary())], ["quality", "row"])

    found = sorted((r.quality, bytes(r.row)) for r in drawn.mapInArrow(run, "quality int, row binary").collect())
    good = np.array([q == 1 for q, _ in found], bool)
    if good.all() or not good.any():
        return None
    packed = np.frombuffer(b"".join(r for _, r in found), np.uint8).reshape(len(found), -1)
    return QualityModel(np.unpackbits(packed, axis=1, count=SIZE).astype(bool), good)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id, score`` for each (``doc_id``, ``text``) row."""
    source = docs.select("doc_id", "text")
    kind = to_arrow_type(source.schema["doc_id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in slices(batches):
            scores = model.score(texts) if model else np.where([bool(t) for t in texts], 0.5, 0.0)
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(scores.astype(float))], ["doc_id", "score"])

    return source.mapInArrow(run, source.select("doc_id", F.lit(0.0).alias("score")).schema)
