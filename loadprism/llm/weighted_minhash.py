"""Near-duplicate documents by improved consistent weighted sampling.

A document is a weighted set of five-word shingles.  A shingle counts once however
often a text repeats it, with a damped inverse document frequency: passages that many
documents share count a little less, yet copies in a large group stay similar.
Samples of two documents agree as often as their weighted Jaccard similarity.  Samples are
banded: documents that share a band's key share a bucket.  First each bucket gives its
spanning tree of closest pairs, then all pairs that may still join different groups; the
exact similarity decides on each.  So a large group of copies takes about one comparison a
document, and no pair that could join two groups goes without one.

Equal texts are grouped first, and only one of each goes on.  Documents without
words are in no group but their own.  Texts under five words are one shingle.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadprism.llm.components import connected_components
from loadprism.llm.text_encoder import slices
from loadprism.session import materialize

WORDS = 5
THRESHOLD = 0.8
#: A pair of similarity 0.8 shares a band with a chance of 0.998.
BANDS, ROWS = 12, 4
#: Two documents are compared if so many of their samples agree; at a similarity of 0.8 fewer
#: do with a chance of 0.0003.
LEAST_AGREEING = 28
#: Documents of a bucket that one task takes at once.
SHARD = 4_096
#: Documents that each one is compared with before it may have to meet all others.
CLOSEST = 8
#: Document frequencies are counted in so many buckets, a fixed size at any scale.
BUCKET_BITS = 16
#: Shingles sampled at a time, to bound memory on very long texts.
BLOCK = 20_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Sorted 32-bit hashes of the text's distinct shingles."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")
    gap = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint32)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * _powers(FACTOR, len(codes)), dtype=np.uint64)])
    words = _mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(codes))[starts])
    n = max(len(words) - WORDS + 1, 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(words))):
        rolled = (rolled + words[k : k + n]) * FACTOR
    return np.unique((_mixed(rolled) >> np.uint64(32)).astype(np.uint32))


def document_shares(docs: DataFrame) -> np.ndarray:
    """For each bucket of shingles, the share of all documents that hold one of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(1 << BUCKET_BITS, np.int64), 0
        for _, texts in slices(batches):
            for text in texts:
                counts[np.unique(shingles(text) >> np.uint32(32 - BUCKET_BITS))] += 1
            n += len(texts)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *used]), pa.array([n, *counts[used]])], ["bucket", "n"])

    counted = docs.select("doc_id", "text").mapInArrow(run, "bucket long, n long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()  # a row a bucket at most
    shares, total = np.zeros(1 << BUCKET_BITS), max(sum(r.n for r in rows if r.bucket < 0), 1)
    for r in rows:
        if r.bucket >= 0:
            shares[r.bucket] = r.n / total
    return shares


def damped_idf(shares: np.ndarray) -> np.ndarray:
    """Weights from about 1 (in every document) to 1.7 (in one of a million)."""
    return (1 + np.log1p(1 / np.maximum(shares, 1e-6)) / 20).astype(np.float32)


def weights(found: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weight of each shingle."""
    return idf[found >> np.uint32(32 - BUCKET_BITS)]


def similarity(a: np.ndarray, b: np.ndarray, idf: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sets of shingles."""
    shared = weights(np.intersect1d(a, b, assume_unique=True), idf).sum(dtype=float)
    return shared / (weights(a, idf).sum(dtype=float) + weights(b, idf).sum(dtype=float) - shared)


class Sampler:
    """Draws BANDS x ROWS consistent samples from weighted shingle sets."""

    def __init__(self, idf: np.ndarray):
        random = np.random.default_rng(7)
        self.idf = idf
        self.r = random.gamma(2, 1, 1 << 16).astype(np.float32)
        self.log_c = np.log(random.gamma(2, 1, 1 << 16)).astype(np.float32)
        self.beta = random.random(1 << 16).astype(np.float32)
        self.mixers = (random.integers(1, 1 << 62, BANDS * ROWS, np.uint64) << np.uint64(1)) | np.uint64(1)

    def bands(self, found: np.ndarray) -> tuple[list[int], bytes]:
        """One key a band, and a byte for each sample."""
        least = np.full(BANDS * ROWS, np.inf, np.float32)
        picked = np.zeros(BANDS * ROWS, np.uint64)
        log_weights = np.log(weights(found, self.idf)).astype(np.float32)
        for start in range(0, len(found), BLOCK):
            part = found[start : start + BLOCK].astype(np.uint64)
            at = (part * self.mixers[:, None]) >> np.uint64(48)  # which random numbers a shingle has in a sample
            r, beta = self.r[at], self.beta[at]
            t = np.floor(log_weights[start : start + BLOCK] / r + beta)
            log_a = self.log_c[at] - r * (t - beta) - r
            best = log_a.argmin(axis=1)
            row = np.arange(len(best))
            better = log_a[row, best] < least
            least = np.where(better, log_a[row, best], least)
            sample = _mixed(part[best] * FACTOR + t[row, best].astype(np.int64).astype(np.uint64))
            picked = np.where(better, sample, picked)
        keys = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            keys = _mixed((keys + picked[k::ROWS]) * FACTOR)
        return keys.astype(np.int64).tolist(), (picked >> np.uint64(56)).astype(np.uint8).tobytes()


def sample_documents(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc_id, digest`` of the text, ``shingles``, ``bands`` and ``samples`` (these empty
    without words), and the shingles' total ``weight``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(idf)
        for keys, texts in slices(batches):
            found = [shingles(t) for t in texts]
            drawn = [sampler.bands(f) if len(f) else ([], b"") for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, pa.int64()),
                    pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).digest() for t in texts], pa.binary()),
                    pa.array([f.tobytes() for f in found], pa.binary()),
                    pa.array([bands for bands, _ in drawn], pa.list_(pa.int64())),
                    pa.array([samples for _, samples in drawn], pa.binary()),
                    pa.array([weights(f, idf).sum(dtype=float) for f in found], pa.float64()),
                ],
                ["doc_id", "digest", "shingles", "bands", "samples", "weight"],
            )

    schema = "doc_id long, digest binary, shingles binary, bands array<long>, samples binary, weight double"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def similar_pairs(pairs: DataFrame, sets: DataFrame, idf: np.ndarray) -> DataFrame:
    """``a, b, linked`` for (``a``, ``b``) pairs of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = ([np.frombuffer(s.as_buffer(), np.uint32) for s in batch.column(k)] for k in (2, 3))
            linked = [similarity(p, q, idf) >= THRESHOLD for p, q in zip(x, y, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    joined = pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y")
    return joined.mapInArrow(run, "a long, b long, linked boolean")


class Bucket(NamedTuple):
    """Documents of a bucket: samples (a column a document, which is much faster to compare in
    large buckets), groups, total weights, and the weights of the shingles that others may have too."""

    samples: np.ndarray
    groups: np.ndarray
    weights: np.ndarray
    shared: np.ndarray

    def agreeing(self, x: int) -> np.ndarray:
        """How many samples each document has in common with one of them; 0 where too few
        are, or where the weights leave no room for a link."""
        agree = (self.samples == self.samples[:, x, None]).sum(axis=0, dtype=np.uint8)
        most = np.minimum(self.shared, self.shared[x])
        possible = most >= (THRESHOLD - 1e-6) * (self.weights + self.weights[x] - most)
        return np.where(possible & (agree >= LEAST_AGREEING), agree, 0)


def spanning_pairs(bucket: Bucket) -> list[tuple[int, int]]:
    """Trees over a bucket's documents in which the most samples agree."""
    n, pairs = len(bucket.groups), []
    agreeing, nearest, outside = np.zeros(n, int), np.zeros(n, int), np.ones(n, bool)
    new = 0
    for _ in range(n - 1):
        outside[new] = False
        agree = bucket.agreeing(new)
        closer = outside & (agree > agreeing)
        agreeing[closer], nearest[closer] = agree[closer], new
        new = int(np.where(outside, agreeing, -1).argmax())
        if agreeing[new]:
            pairs.append((int(nearest[new]), new))
    return pairs


def joining_pairs(bucket: Bucket, closest: int | None = None) -> list[tuple[int, int]]:
    """All pairs of a bucket that may join two groups, or the ``closest`` ones of each document.
    The largest group's documents are marked with group -1 and are only met by the others."""
    pairs = []
    for x in np.flatnonzero(bucket.groups >= 0):
        agreeing = np.where(bucket.groups != bucket.groups[x], bucket.agreeing(x), 0)
        near = np.flatnonzero(agreeing)
        if closest and len(near) > closest:
            near = near[np.argpartition(agreeing[near], -closest)[-closest:]]
        pairs += [(int(x), int(y)) for y in near]
    return pairs


def bucket_pairs(members: DataFrame, choose: Callable[[Bucket], list[tuple[int, int]]]) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) that ``choose`` finds in each ``shard`` of each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            held = [*rest, batch] if batch is not None else rest
            if not held:
                return
            part = pa.Table.from_batches(held).combine_chunks()
            band, shard, ids, *figures = (part.column(c).to_numpy() for c in ("band", "shard", "doc_id", "group", "weight", "shared"))
            samples = np.frombuffer(b"".join(part.column("samples").to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
            edges = [0, *(np.flatnonzero((band[1:] != band[:-1]) | (shard[1:] != shard[:-1])) + 1).tolist(), len(ids)]
            if batch is not None:  # the last bucket may go on in the next batch
                edges.pop()
                rest = part.slice(edges[-1]).to_batches()
            found = [
                (ids[start + i], ids[start + j])
                for start, end in itertools.pairwise(edges)
                if end - start > 1
                for i, j in choose(Bucket(np.ascontiguousarray(samples[start:end].T), *(c[start:end] for c in figures)))
            ]
            if found:
                pairs = np.sort(np.array(found, np.int64), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    dealt = members.select("band", "shard", "doc_id", "samples", "group", "weight", "shared").repartition("band", "shard")
    return dealt.sortWithinPartitions("band", "shard").mapInArrow(run, "a long, b long").filter("a < b").distinct()


def lone_weights(members: DataFrame, sets: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc_id, lone``: the weight of the shingles that none of the other members has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, held in zip(batch.column(0), batch.column(1), strict=True):
                found = np.frombuffer(held.as_buffer(), np.uint32)
                arrays = [pa.array(np.full(len(found), doc_id.as_py())), pa.array(found.astype(np.int64)), pa.array(weights(found, idf).astype(float))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "shingle", "weight"])

    held = sets.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    rows = held.select("doc_id", "shingles").mapInArrow(run, "doc_id long, shingle long, weight double")
    holders = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("weight").alias("weight"))
    return holders.filter("n = 1").groupBy("doc_id").agg(F.sum("weight").alias("lone"))


def link_buckets(members: DataFrame, sets: DataFrame, idf: np.ndarray) -> DataFrame:
    """Links (``a``, ``b``) that connect the similar documents of each bucket.

    ``members`` holds (``band``, ``doc_id``, ``samples``, ``weight``, ``n``), the last being the size
    of the bucket.  A large bucket is dealt out in shards.  After the spanning trees, all
    documents but those of a bucket's largest group go to every shard, so that they meet the
    whole bucket: first each meets those closest to it, then whoever is left meets all others
    that it can be similar to.  Someone with many shingles of their own can't be similar to
    anyone, which spares the distant relatives of a large group.
    """
    shards = F.expr(f"cast((n - 1) div {SHARD} + 1 as int)")
    own_shard = F.pmod(F.xxhash64("doc_id"), shards).cast("int")
    start = members.select("*", own_shard.alias("shard"), F.lit(0).cast("long").alias("group"), F.col("weight").alias("shared"))
    checked = materialize(similar_pairs(bucket_pairs(start, spanning_pairs), sets, idf), "similar_pairs")
    for choose in (functools.partial(joining_pairs, closest=CLOSEST), joining_pairs):
        groups = connected_components(checked.filter("linked").select("a", "b"))
        placed = members.join(groups, F.col("doc_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "doc_id"))
        placed = materialize(placed.drop("node", "component"), "bucket_groups")
        sizes = placed.groupBy("band", "group").agg(F.count("*").alias("size"))
        mixed = sizes.groupBy("band").agg(F.count("*").alias("groups"), F.max_by("group", F.struct("size", "group")).alias("largest"))
        placed = placed.join(mixed.filter("groups > 1").select("band", "largest"), "band")
        if choose is joining_pairs:  # smaller buckets have met in full
            placed = placed.filter(F.col("n") > CLOSEST)
            placed = placed.join(lone_weights(placed, sets, idf), "doc_id", "left")
            placed = placed.withColumn("shared", F.col("weight") - F.coalesce("lone", F.lit(0.0)))
        else:
            placed = placed.withColumn("shared", F.col("weight"))
        in_largest = F.col("group") == F.col("largest")
        everywhere = F.when(in_largest, F.array(own_shard)).otherwise(F.sequence(F.lit(0), shards - 1))
        placed = placed.withColumn("shard", F.explode(everywhere)).withColumn("group", F.when(in_largest, -1).otherwise(F.col("group")))
        joining = bucket_pairs(placed, choose).join(checked, ["a", "b"], "left_anti")
        checked = checked.union(materialize(similar_pairs(joining, sets, idf), "similar_pairs"))
    return checked.filter("linked").select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, group_id`` for each (``doc_id``, ``text``) row with a document id;
    ``group_id`` is the smallest document id of the group."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    idf = damped_idf(document_shares(docs))
    sampled = materialize(sample_documents(docs, idf), "shingle_samples")
    worded = sampled.filter("size(bands) > 0")
    firsts = worded.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = materialize(worded.select("doc_id", "digest").join(firsts, "digest").select("doc_id", "first"), "equal_texts")
    one_of_each = copies.filter("doc_id = first").select("doc_id").distinct()
    banded = worded.dropDuplicates(["doc_id"]).join(one_of_each, "doc_id", "left_semi").select("doc_id", "samples", "weight", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = materialize(banded.join(shared, "band").select("band", "doc_id", "samples", "weight", "n"), "band_members")
    links = link_buckets(members, sampled.select("doc_id", "shingles"), idf)
    groups = connected_components(links)
    named = copies.join(groups, F.col("first") == F.col("node"), "left")
    grouped = named.select("doc_id", F.coalesce("component", "first").alias("group_id"))
    alone = sampled.filter("size(bands) = 0").select("doc_id", F.col("doc_id").alias("group_id"))
    return grouped.union(alone)
