"""BPE encoding that reuses content-defined chunks, and decoding.

A rolling hash over the last characters chooses the cuts, so that a passage
which several documents share falls into the same chunks wherever it stands.
Each worker encodes a chunk once.  A cut may lie inside a word; the text around
each join, out to the nearest places where the tokenizer itself cuts, is encoded
again, which makes the ids equal to those of the whole text.

Null texts count as empty and have no ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loadprism.llm.text_encoder import TextEncoder, id_lists, slices, text_encoder

#: Characters that decide on a cut, and the mean distance between cuts.
WINDOW = 24
MEAN_CHUNK = 256
#: Characters of chunk text kept per worker; a full cache starts anew.
MAX_CACHED_CHARS = 24_000_000
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def cut_points(text: str) -> list[int]:
    """Where chunks end: positions whose preceding WINDOW characters hash to a cut."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    n = len(codes)
    if n <= WINDOW:
        return [n]
    sums = np.cumsum(codes * _powers(_FACTOR, n), dtype=np.uint64)
    window = sums[WINDOW:] - sums[:-WINDOW]
    rolled = window * _powers(_INVERSE, n)[: n - WINDOW]
    rolled ^= rolled >> np.uint64(29)
    rolled *= np.uint64(0xBF58476D1CE4E5B9)
    cuts = np.flatnonzero((rolled >> np.uint64(40)) % np.uint64(MEAN_CHUNK) == 0) + WINDOW + 1
    return [*(c for c in cuts.tolist() if c < n), n]


def split_chunks(text: str) -> list[str]:
    """The text in content-defined chunks."""
    ends = cut_points(text)
    return [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class ChunkedEncoder:
    """Encodes texts chunk by chunk and keeps what it encoded."""

    def __init__(self, encoder: TextEncoder):
        self.encoder = encoder
        self._chunks: dict[str, tuple[str, bytes, str]] = {}
        self._chars = 0

    def _learn(self, chunks: set[str]) -> None:
        """Keep each new chunk's first piece, the ids between, and its last piece.

        The outer pieces may go on in the neighbouring chunks.
        """
        if self._chars > MAX_CACHED_CHARS:
            self._chunks.clear()
            self._chars = 0
        new = {c: self.encoder.pieces(c) for c in chunks if c not in self._chunks}
        for chunk, pieces in new.items():
            last = pieces[-1] if len(pieces) > 1 else ""
            self._chunks[chunk] = (pieces[0], self.encoder.join(pieces[1:-1]), last)
            self._chars += len(chunk)

    def _parts(self, chunks: list[str]) -> list[bytes | list[str]]:
        """Ids of what lies inside chunks, and in between the pieces that span their joins."""
        parts: list[bytes | list[str]] = []
        spanning = ""
        for chunk in chunks:
            first, inner, last = self._chunks[chunk]
            spanning += first
            if last:
                parts += [self.encoder.pieces(spanning), inner]
                spanning = last
        return [*parts, self.encoder.pieces(spanning)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text, equal to the tokenizer's own."""
        whole = [not self.encoder.divides(t) for t in texts]
        chunks = [[] if w or not t else split_chunks(t) for t, w in zip(texts, whole, strict=True)]
        self._learn({c for found in chunks for c in found})
        parts = [self._parts(found) for found in chunks]
        return [
            self.encoder.encode_plain([text])[0] if w
            else b"".join(p if isinstance(p, bytes) else self.encoder.join(p) for p in found)
            for text, w, found in zip(texts, whole, parts, strict=True)
        ]


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its ``ids``, and ``decoded``, the text they decode to.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that the workers can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkedEncoder(text_encoder(tokenizer))
        for keys, texts in slices(batches):
            encoded = encoder.encode(texts)
            ids = [np.frombuffer(e, "<u4").tolist() for e in encoded]
            decoded = encoder.encoder.tokenizer.decode_batch(ids, skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, kind), id_lists(encoded), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"]
            )

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    key = source.schema["doc_id"].dataType
    kind = to_arrow_type(key)
    return source.mapInArrow(run, f"doc_id {key.simpleString()}, ids array<int>, decoded string")
