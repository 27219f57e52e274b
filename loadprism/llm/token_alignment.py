"""Alignment of two tokenizers' tokens, and how often token pairs meet over a corpus.

Both tokenizers start anew at a blank after another character, so text between two
such places has its own groups wherever it stands.  A group ends where tokens of
both end.  A long text is cut into chunks of bytes at any place; each chunk gives a
``Fragment``: bytes open towards what comes before, closed groups, and bytes open
towards what follows.  Joining fragments is associative, so the fragments of one
document are joined in a tree, over as many tasks as it takes.

Null and empty texts, and texts whose token bytes are not the text with a blank in
front, have no tokens.  Repeated rows count as documents of their own.  An empty
table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadprism.llm.text_encoder import TextEncoder
from loadprism.session import materialize

#: Bytes of text that one fragment starts from.
CHUNK_BYTES = 1 << 16
#: Fragments that one step of the tree joins.
FAN_IN = 16
#: 2 to this power documents look up their pair counts together.
BLOCK_BITS = 9
#: Words kept per worker with each tokenizer's ids; a full cache starts anew.
MAX_CACHED = 150_000
#: Both tokenizers end a token before a blank that follows another visible character.
WORDS = re.compile(r"(?<=\S)(?= )")
FIRST_CUT = re.compile(rb"[!-~](?= )")
LAST_CUT = re.compile(rb".*[!-~](?= )", re.DOTALL)


class Aligned(NamedTuple):
    """Groups of a stretch of text, as ``a1,a2|b1;...``, and how often each id pair is linked in it."""

    groups: str
    n_a: int
    n_b: int
    n_groups: int
    pairs: np.ndarray
    times: np.ndarray
    exact: bool = True


NOTHING = Aligned("", 0, 0, 0, np.zeros(0, np.int64), np.zeros(0, np.int64))


class Fragment(NamedTuple):
    """Part of a text; without ``closed`` groups, all of it is in ``head``."""

    head: bytes
    closed: Aligned | None = None
    tail: bytes = b""


def joined(parts: Iterable[Aligned]) -> Aligned:
    """Stretches that follow each other, as one."""
    parts = list(parts)
    pairs, place = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, place, np.concatenate([p.times for p in parts]))
    n_a, n_b, n_groups = (sum(p[k] for p in parts) for k in (1, 2, 3))
    groups = ";".join(p.groups for p in parts if p.groups)
    return Aligned(groups, n_a, n_b, n_groups, pairs, times, all(p.exact for p in parts))


def _byte_values() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


class Vocabulary:
    """Bytes of each token id, and the id in decimal digits with what may follow it."""

    def __init__(self, tokens: list[bytes], last: str):
        self.bytes = np.array([*tokens, None], object)[:-1]
        self.lengths = np.array([len(t) for t in tokens])
        self.inner, self.last = (np.array([f"{i}{end}" for i in range(len(tokens))], object) for end in (",", last))


class Aligner:
    """Aligns a byte-level ``tokenizers`` file (A) with a ``sentencepiece`` model (B)."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        self.encoder = TextEncoder(a_path, MAX_CACHED)
        self.encoder.tokenizer.encode_special_tokens = True
        self.model = SentencePieceProcessor(model_file=b_path)
        values, tokens = _byte_values(), self.encoder.tokenizer.get_vocab(with_added_tokens=True)
        a_tokens = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            a_tokens[i] = bytes(values[c] for c in token) if all(c in values for c in token) else token.encode()
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        b_tokens = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)
        ]
        self.a, self.b = Vocabulary(a_tokens, "|"), Vocabulary(b_tokens, ";")
        self._words: dict[str, bytes] = {" ": np.array([self.model.piece_to_id("\u2581")], "<u4").tobytes()}

    def _encode_b(self, stretches: list[str]) -> list[bytes]:
        """B's ids of stretches that start with a blank, which B adds itself."""
        cut = [WORDS.split(s) for s in stretches]
        if len(self._words) > MAX_CACHED:
            self._words = {" ": self._words[" "]}
        new = list({w for words in cut for w in words}.difference(self._words))
        ids = self.model.encode([w[1:] for w in new], num_threads=1)
        self._words.update((w, array("I", i).tobytes()) for w, i in zip(new, ids, strict=True))
        return [b"".join(map(self._words.__getitem__, words)) for words in cut]

    def _same_bytes(self, text: bytes, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether both tokenizers' tokens are the text; A changes nothing unless it normalises."""
        if b"".join(self.b.bytes[b]) != text or self.a.lengths[a].sum() != len(text):
            return False
        return self.encoder.tokenizer.normalizer is None or b"".join(self.a.bytes[a]) == text

    def align(self, stretches: list[str]) -> list[Aligned]:
        """Groups of each stretch, which starts with a blank and ends where a token of both ends.

        All stretches go through the arrays at once, as if they were one text."""
        found = [[np.frombuffer(i, "<u4") for i in ids] for ids in (self.encoder.encode(stretches), self._encode_b(stretches))]
        exact = [self._same_bytes(s.encode(), a, b) for s, a, b in zip(stretches, *found, strict=True)]
        kept = [[i for i, e in zip(ids, exact, strict=True) if e] for ids in found]
        if not any(exact):
            return [NOTHING._replace(exact=False) for _ in stretches]
        n_a, n_b = (np.array([len(i) for i in ids]) for ids in kept)
        a, b = (np.concatenate(ids).astype(np.int64) for ids in kept)
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = (np.searchsorted(ends, common) for ends in (a_ends, b_ends))  # where groups end
        a_size, b_size = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)

        # Text of the groups: A's ids of a group, then B's.
        a_text, b_text = self.a.inner[a], self.b.inner[b]
        a_text[a_last], b_text[b_last] = self.a.last[a[a_last]], self.b.last[b[b_last]]
        text = np.empty(len(a) + len(b), object)
        text[np.arange(len(a)) + np.repeat(b_last - b_size + 1, a_size)] = a_text
        text[np.arange(len(b)) + np.repeat(a_last + 1, b_size)] = b_text

        # Links: every A id of a group with every B id of it.
        links = a_size * b_size
        group = np.repeat(np.arange(len(links)), links)
        nth = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        left = a[(a_last - a_size + 1)[group] + nth // b_size[group]]
        right = b[(b_last - b_size + 1)[group] + nth % b_size[group]]
        groups_to = np.searchsorted(a_last, np.cumsum(n_a) - 1) + 1
        owner = np.searchsorted(groups_to, group, "right")
        order = np.argsort((owner << 44) | (left << 22) | right)  # up to 4 million ids each
        keys = np.stack([owner, left, right])[:, order]
        new = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        times = np.diff(np.append(new, len(order)))
        pairs, bounds = keys[1, new] << 32 | keys[2, new], np.searchsorted(keys[0, new], np.arange(len(n_a) + 1))

        out, k, texts = [], 0, np.append(0, np.cumsum(n_a + n_b))
        n_groups = np.diff(groups_to, prepend=0)
        for e in exact:
            if not e:
                out.append(NOTHING._replace(exact=False))
                continue
            written = "".join(text[texts[k] : texts[k + 1]])[:-1]
            held = slice(bounds[k], bounds[k + 1])
            out.append(Aligned(written, int(n_a[k]), int(n_b[k]), int(n_groups[k]), pairs[held], times[held]))
            k += 1
        return out

    def fragment(self, chunk: bytes) -> Fragment:
        """What a chunk of a text's bytes, cut anywhere, tells by itself."""
        first = FIRST_CUT.search(chunk)
        if not first:
            return Fragment(chunk)
        start, end = first.end(), LAST_CUT.match(chunk).end()
        closed = self.align([chunk[start:end].decode()])[0] if end > start else NOTHING
        return Fragment(chunk[:start], closed, chunk[end:])

    def compose(self, f: Fragment, g: Fragment) -> Fragment:
        """The fragment of two parts that follow each other."""
        if f.closed is None:
            return Fragment(f.head + g.head, g.closed, g.tail)
        if g.closed is None:
            return Fragment(f.head, f.closed, f.tail + g.head)
        between = f.tail + g.head
        return Fragment(f.head, joined([f.closed, *self.align([between.decode()]), g.closed]), g.tail)

    def finish(self, f: Fragment) -> Aligned:
        """Groups of a whole text that is not empty, from its only fragment."""
        head = self.align([f" {f.head.decode()}"])
        return head[0] if f.closed is None else joined([*head, f.closed, *self.align([f.tail.decode()])])


@functools.lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """The aligner of this worker process; tasks share it."""
    return Aligner(a_path, b_path)


RESULT = "groups string, n_a long, n_b long, n_groups long, pairs array<long>, times array<long>"
FRAGMENT = f"row long, doc_id long, part long, head binary, closed boolean, exact boolean, tail binary, {RESULT}"


def _columns(found: list[Aligned]) -> dict[str, list]:
    """Columns of RESULT."""
    columns = {k: [getattr(f, k) for f in found] for k in ("groups", "n_a", "n_b", "n_groups")}
    return columns | {k: [getattr(f, k) for f in found] for k in ("pairs", "times")}


def _whole(found: list[Aligned], digest: bool) -> dict[str, list]:
    """Columns of RESULT for whole texts: those with other bytes have no tokens."""
    columns = _columns([f if f.exact else NOTHING for f in found])
    if digest:
        columns["groups"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in columns["groups"]]
    return columns


def _aligned_texts(docs: DataFrame, a_path: str, b_path: str, digest: bool) -> DataFrame:
    """Texts that are one chunk."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("groups", pa.string()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64())]
        + [("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(a_path, b_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = part.column(1).to_pylist()
                aligned = iter(both.align([f" {t}" for t in texts if t]))
                found = _whole([next(aligned) if t else NOTHING for t in texts], digest)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), **found}, schema)

    return docs.mapInArrow(run, f"doc_id long, {RESULT}")


def _aligned_long_texts(docs: DataFrame, a_path: str, b_path: str, digest: bool) -> DataFrame:
    """Texts of several chunks, whose fragments are joined in a tree."""
    size = F.lit(CHUNK_BYTES)
    last = F.expr(f"cast((octet_length(text) - 1) div {CHUNK_BYTES} as int)")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("bytes"), last.alias("last"))
    parts = rows.select("row", "doc_id", "bytes", F.explode(F.sequence(F.lit(0), "last")).alias("part"))
    chunks = parts.select("row", "doc_id", F.col("part").cast("long"), F.substring("bytes", F.col("part") * size + 1, size).alias("chunk"))

    def table(keys: pd.DataFrame, found: list[Fragment]) -> pd.DataFrame:
        closed = _columns([f.closed or NOTHING for f in found])
        state = {"closed": [f.closed is not None for f in found], "exact": [f.closed is None or f.closed.exact for f in found]}
        ends = {"head": [f.head for f in found], "tail": [f.tail for f in found]}
        return pd.concat([keys.reset_index(drop=True), pd.DataFrame(ends | state | closed)], axis=1)

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield table(frame[["row", "doc_id", "part"]], [aligner(a_path, b_path).fragment(bytes(c)) for c in frame.chunk])

    def folded(frame: pd.DataFrame) -> Fragment:
        parts = []
        for r in frame.sort_values("part").itertuples():
            closed = Aligned(r.groups, r.n_a, r.n_b, r.n_groups, r.pairs, r.times, r.exact) if r.closed else None
            parts.append(Fragment(bytes(r.head), closed, bytes(r.tail)))
        return functools.reduce(aligner(a_path, b_path).compose, parts)

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        key = frame[["row", "doc_id", "part"]].head(1).assign(part=frame.part.iloc[0] // FAN_IN)
        return table(key, [folded(frame)])

    def close(frame: pd.DataFrame) -> pd.DataFrame:
        whole = _whole([aligner(a_path, b_path).finish(folded(frame))], digest)
        return pd.DataFrame({"doc_id": frame.doc_id.head(1).to_numpy(), **whole})

    fragments = chunks.repartition("row", "part").mapInPandas(split, FRAGMENT)
    longest = docs.agg(F.max(last)).first()[0] or 0
    while longest >= FAN_IN:
        fragments = fragments.groupBy("row", F.expr(f"part div {FAN_IN}")).applyInPandas(join, FRAGMENT)
        longest //= FAN_IN
    return fragments.groupBy("row").applyInPandas(close, f"doc_id long, {RESULT}")


def _pairs_of_blocks(aligned: DataFrame) -> DataFrame:
    """``block, pair, n``: documents of a block that hold the pair, in one row or several."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, pairs = batch.column(0).to_numpy(), batch.column(1)
            for block in np.unique(blocks):
                held = pairs.filter(pa.array(blocks == block)).flatten().to_numpy()
                found, n = np.unique(held, return_counts=True)
                arrays = [pa.array(np.full(len(found), block)), pa.array(found), pa.array(n)]
                yield pa.RecordBatch.from_arrays(arrays, ["block", "pair", "n"])

    return aligned.select("block", "pairs").mapInArrow(run, "block long, pair long, n long")


def align_tokens(
    docs: DataFrame, a_path: str, b_path: str, digest: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``groups`` lists the ids of both tokenizers in each group, as ``a1,a2|b1;a3|b2,b3``.  They take
    more room than the texts; with ``digest`` only their SHA-256 is kept ('' without tokens).
    All pairs within a group are links.  A pair's count is the number of documents that
    hold it; ``count_sum`` adds the counts of a document's links, and ``n_best`` counts
    the links whose B id is one that their A id meets in the most documents.

    Documents look their pairs up by the block: a block's distinct pairs are far fewer than
    those of its documents, and they alone are joined with the counts of the corpus.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.octet_length("text") > CHUNK_BYTES, F.lit(False))
    short = _aligned_texts(source.filter(~is_long), a_path, b_path, digest)
    both = short.unionByName(_aligned_long_texts(source.filter(is_long), a_path, b_path, digest))
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    aligned = materialize(both.withColumn("block", block), "aligned_tokens")

    held = materialize(_pairs_of_blocks(aligned), "token_pairs")
    counts = held.groupBy("pair").agg(F.sum("n").alias("docs"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))  # as many rows as B has ids, at most
    counts = counts.withColumn("best", F.col("docs") == F.max("docs").over(of_a))
    looked_up = held.select("block", "pair").join(counts, "pair")

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        pairs, first = np.unique(known.column("pair").to_numpy(), return_index=True)
        docs, best = (known.column(c).to_numpy()[first].astype(np.int64) for c in ("docs", "best"))
        ends = np.cumsum([0, *rows.column("pairs").combine_chunks().value_lengths().to_pylist()])
        at = np.searchsorted(pairs, rows.column("pairs").combine_chunks().flatten().to_numpy())
        times = rows.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        sums = {"n_links": times, "n_best": times * best[at], "count_sum": times * docs[at]}
        totals = {k: np.diff(np.concatenate([[0], np.cumsum(v)])[ends]) for k, v in sums.items()}
        kept = {c: rows.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")}
        return pa.table({**kept, **totals, "groups": rows.column("groups")})

    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return aligned.groupBy("block").cogroup(looked_up.groupBy("block")).applyInArrow(score, columns)
