"""Pack tokenized documents into training sequences of a fixed length.

A document is cut into full sequences and a remainder.  The histogram of the
pieces' lengths, a few hundred numbers at any size of corpus, goes to the
driver, where ``cutting_stock`` plans which lengths share a sequence.  Pieces
are ranked within their length, and the plan says where each rank goes.

Null texts count as empty: only the end id is packed.  Pieces of repeated rows
are packed separately.  An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loadprism.llm.cutting_stock import plan_patterns
from loadprism.llm.text_encoder import id_lists, slices, text_encoder
from loadprism.session import materialize

SEQUENCE_LENGTH = 1024
#: Lengths are planned in steps of this many tokens, rounded up.
STEP = 16


def narrow(ids: bytes) -> bytes:
    """The ids of a piece in two bytes each if all fit, else in four as they were."""
    found = np.frombuffer(ids, "<u4")
    return found.astype("<u2").tobytes() if found.max(initial=0) < 1 << 16 else ids


def widened(packed: pa.Array, length: pa.Array) -> pa.Array:
    """Lists of ids from what ``narrow`` made of ``length`` ids each."""
    kinds = ["<u2" if len(p.as_buffer()) == 2 * n else "<u4" for p, n in zip(packed, length.to_pylist(), strict=True)]
    return id_lists([np.frombuffer(p.as_buffer(), k).astype("<u4").tobytes() for p, k in zip(packed, kinds, strict=True)])


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, length: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's ids and the end id, cut into pieces of at most ``length``.

    ``task`` and ``local_rank`` number the pieces of a size (``steps``) in a task.
    ``packed`` holds the ids as ``narrow`` leaves them, which halves what is stored and shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for keys, texts in slices(batches):
            rows, pieces = [], []
            for key, ids in zip(keys, encoder.encode(texts), strict=True):
                ids += end_id.to_bytes(4, "little")
                for start in range(0, len(ids), 4 * length):
                    piece = ids[start : start + 4 * length]
                    steps = -(-len(piece) // (4 * STEP))
                    rows.append((key, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, task, steps, seen[steps]))
                    seen[steps] += 1
                    pieces.append(narrow(piece))
            if rows:
                columns = list(zip(*rows, strict=True))
                arrays = [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:]), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names)

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    key_type = source.schema["doc_id"].dataType
    kind = to_arrow_type(key_type)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "steps", "local_rank", "packed"]
    longs = ", ".join(f"{n} long" for n in names[1:-1])
    return source.mapInArrow(run, f"doc_id {key_type.simpleString()}, {longs}, packed binary")


def plan_slots(histogram: dict[int, int], length: int) -> pd.DataFrame:
    """For each size, which ranks go to which sequences.

    Ranks from ``first`` on fill ``each`` slots, from ``slot`` on, of every
    sequence from ``sequence`` on.
    """
    counts = np.zeros(length // STEP, int)
    for steps, n in histogram.items():
        counts[steps - 1] = n
    used, sequence, rows = np.zeros_like(counts), 0, []
    for pattern, times in plan_patterns(counts):
        slot = 0
        for k in np.flatnonzero(pattern)[::-1]:
            each = int(pattern[k])
            rows.append((k + 1, used[k], each, sequence, slot))
            used[k] += each * times
            slot += each
        sequence += times
    return pd.DataFrame(rows, columns=["steps", "first", "each", "sequence", "slot"]).sort_values(["steps", "first"])


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and the piece's ``ids``.

    ``length`` is a multiple of ``STEP``.  The pieces are written once to the
    shared folder; everything after works on their few numbers.
    """
    pieces = materialize(token_pieces(docs, tokenizer, end_id, length, id_col, text_col), "token_pieces")
    by_task = pieces.groupBy("task", "steps").agg(F.count("*").alias("n"))
    histogram = {r.steps: r.n for r in by_task.groupBy("steps").agg(F.sum("n").alias("n")).collect()}
    slots = {k: rows.to_numpy() for k, rows in plan_slots(histogram, length).groupby("steps")}

    @F.pandas_udf("sequence_id long, slot long")
    def place(steps: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(steps), 2), np.int64)
        for size, group in rank.groupby(steps.to_numpy()):
            plan = slots[size]
            _, first, each, sequence, slot = plan[np.searchsorted(plan[:, 1], group, "right") - 1].T
            nth = group.to_numpy() - first
            out[group.index] = np.stack([sequence + nth // each, slot + nth % each], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "slot"])

    earlier = Window.partitionBy("steps").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("task", "steps", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    placed = pieces.join(bases, ["task", "steps"]).withColumn("at", place("steps", F.col("base") + F.col("local_rank")))
    before = Window.partitionBy("at.sequence_id").orderBy("at.slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "at.sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
        "packed",
    )
    ids = F.arrow_udf(widened, "array<int>")
    return placed.withColumn("ids", ids("packed", "length")).drop("packed")
