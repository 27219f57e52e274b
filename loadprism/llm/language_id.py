"""Language identification in two steps: family first, then the language within it.

Both steps use one-versus-one linear support vector machines over hashed
character n-grams.  The models are fitted on at most ``MAX_TRAINING`` labelled
documents, drawn evenly over the languages by a hash of the document id.

A null text and a text without letters get ``und`` with score 0.  With no
labelled document at all every text is ``und``.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadprism.llm.linear_svm import fit_hinge, hashed_ngrams, sigmoid
from loadprism.llm.text_encoder import slices

MAX_TRAINING = 4_000
BITS = 12
LONGEST = 4
#: Languages by family, as ISO 639-1 codes; any other value is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk bs",
    "indic": "hi bn pa gu mr ne ur",
    "semitic": "ar he mt am",
    "turkic": "tr az kk uz ky",
    "uralic": "fi et hu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
NOT_LETTERS = re.compile(r"[\W\d_]+")


def features(text: str) -> np.ndarray:
    """Square roots of n-gram counts over letters and word gaps, at unit length."""
    counts = np.bincount(hashed_ngrams(NOT_LETTERS.sub(" ", text.lower()), LONGEST, BITS), minlength=1 << BITS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


class OneVersusOne:
    """A model for each pair of classes; the class that wins most pairs is the answer.

    Rows end in a 1 for the bias; ``own`` numbers those to learn from.
    """

    def __init__(self, rows: np.ndarray, names: np.ndarray, own: np.ndarray):
        self.classes = sorted(set(names[own]))
        self.pairs = list(itertools.combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((len(self.pairs), rows.shape[1]), np.float32)
        for k, (a, b) in enumerate(self.pairs):
            chosen = own[(names[own] == self.classes[a]) | (names[own] == self.classes[b])]
            self.weights[k] = fit_hinge(rows, names[chosen] == self.classes[a], chosen)

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning class and its confidence against its closest rival."""
        n = len(rows)
        wins, closest = np.zeros((n, len(self.classes))), np.ones((n, len(self.classes)))
        chances = sigmoid(3 * (rows @ self.weights[:, :-1].T + self.weights[:, -1]))
        for k, (a, b) in enumerate(self.pairs):
            chance = chances[:, k]
            wins[:, a] += chance > 0.5
            wins[:, b] += chance <= 0.5
            closest[:, a] = np.minimum(closest[:, a], chance)
            closest[:, b] = np.minimum(closest[:, b], 1 - chance)
        best = (wins + closest / 2).argmax(axis=1)
        return best, closest[np.arange(n), best]


class LanguageModel:
    """Family, then language within the family.  Rows to learn from end in a 1 for the bias."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        family = np.array([FAMILY_OF.get(x, x) for x in languages])
        self.family = OneVersusOne(rows, family, np.arange(len(rows)))
        self.within = [OneVersusOne(rows, languages, np.flatnonzero(family == f)) for f in self.family.classes]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text."""
        rows = np.stack([features(t) for t in texts])
        family, score = self.family.predict(rows)
        languages = np.full(len(texts), "und", object)
        for k, model in enumerate(self.within):
            own = np.flatnonzero(family == k)
            if len(own):
                best, chance = model.predict(rows[own])
                languages[own] = [model.classes[b] for b in best]
                score[own] *= chance
        return languages.tolist(), score


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Fit on (``doc_id``, ``text``, ``lang``) rows; None if none has a language and letters."""
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(MAX_TRAINING / len(counts) / n)) for k, n in counts.items()])
    drawn = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, texts in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(languages), pa.array([features(t).tobytes() for t in texts], pa.binary())], ["lang", "row"]
            )

    found = drawn.mapInArrow(run, "lang string, row binary").toArrow()  # about MAX_TRAINING rows
    if not len(found):
        return None
    # Sorted, so that the model does not depend on how the rows arrive.
    order = pc.sort_indices(found, sort_keys=[("lang", "ascending"), ("row", "ascending")]).to_numpy()
    languages = np.array(found["lang"].to_pylist(), object)[order]
    rows = np.ones((len(found), (1 << BITS) + 1), np.float32)
    for at, row in zip(np.argsort(order), found["row"], strict=True):
        rows[at, :-1] = np.frombuffer(row.as_buffer(), np.float32)
    del found
    return LanguageModel(rows, languages)


def predict_languages(docs: DataFrame, model: LanguageModel | None, row: Column | None = None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each (``doc_id``, ``text``) row.

    ``row``, if given, is a further column to carry along, named ``row``.
    """
    source = docs.select("doc_id", "text", *([row.alias("row")] if row is not None else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for _, texts in slices([batch]):
                found, score = model.predict(texts) if model else (["und"] * len(texts), np.zeros(len(texts)))
                letters = [any(map(str.isalpha, t)) for t in texts]
                languages += [x if ok else "und" for x, ok in zip(found, letters, strict=True)]
                scores.append(np.where(letters, score, 0.0))
            if languages:
                arrays = [batch.column(0), pa.array(languages, pa.string()), pa.array(np.concatenate(scores).astype(float))]
                yield pa.RecordBatch.from_arrays([*arrays, *batch.columns[2:]], names)

    names = ["doc_id", "lang_pred", "score", *source.columns[2:]]
    schema = source.select("doc_id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), *source.columns[2:]).schema
    return source.mapInArrow(run, schema)
