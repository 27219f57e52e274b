"""Token ids as length-delimited binary records, with an offset index.

A folder holds ``records`` and ``index``.  A record file holds one frame per
document, in ascending order of document id across and within the files:

    length of the payload    8 bytes, little-endian, unsigned
    masked CRC-32 of these   4 bytes
    payload                  1 byte id width (plus 128: no document id), 8 bytes document id, then the ids
    masked CRC-32 of it      4 bytes
    newline                  1 byte

Ids take 2 bytes where all of a document's ids fit, else 4.  Spark's own writer
commits the files, so a task that runs twice leaves one copy, and any store
that Spark can write to will do.  The index gives each document's file, offset
and length, for reads in shuffled order.

Null texts count as empty and hold only the end id.  Records without a document
id come first.  An empty table gives an empty folder and index.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadprism.llm.text_encoder import slices, text_encoder

#: Characters of text in one record file, about; a file is read as a whole.
CHARS_PER_FILE = 16_000_000
#: Added to the id width of a record whose document id is null.
NO_DOC_ID = 128
INDEX = "doc_id long, file string, offset long, length long, file_tokens_before long, n_tokens long, ids_crc32 long"


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated and shifted, so that checksums of data holding checksums stay useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """The record of one document."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    head = (width + NO_DOC_ID, 0) if doc_id is None else (width, doc_id)
    payload = struct.pack("<Bq", *head) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def frames(data: bytes) -> Iterator[tuple[int, int, int | None, np.ndarray]]:
    """(offset, length, document id, ids) of each record; damaged data raises ValueError."""
    at = 0
    while at < len(data):
        head = data[at : at + 12]
        if len(head) < 12 or masked_crc(head[:8]) != struct.unpack("<I", head[8:])[0]:
            raise ValueError(f"damaged record length at byte {at}")
        end = at + 12 + struct.unpack("<Q", head[:8])[0]
        payload = data[at + 12 : end]
        if len(data) < end + 5 or masked_crc(payload) != struct.unpack("<I", data[end : end + 4])[0]:
            raise ValueError(f"damaged record at byte {at}")
        width, doc_id = struct.unpack("<Bq", payload[:9])
        if width >= NO_DOC_ID:
            width, doc_id = width - NO_DOC_ID, None
        yield at, end + 4 - at, doc_id, np.frombuffer(payload, f"<u{width}", offset=9)
        at = end + 5


def write_token_records(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id``, write the records under ``path``,
    which must not exist, then the index; return the index.

    Index columns: ``doc_id, file, offset, length, file_tokens_before, n_tokens,
    ids_crc32``; the last two come from the bytes read back.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for keys, texts in slices(batches):
            ids = (np.append(np.frombuffer(e, "<u4"), np.uint32(end_id)) for e in encoder.encode(texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([frame(k, i) for k, i in zip(keys, ids, strict=True)], pa.binary())], ["frame"]
            )

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chars = source.agg(F.sum(F.length("text"))).first()[0] or 0
    ordered = source.repartitionByRange(1 + chars // CHARS_PER_FILE, "doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(run, "frame binary")
    encoded.select(F.col("frame").cast("string").alias("value")).write.text(f"{path}/records")
    read_frames(spark, path).write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """The index columns of every record, from the record files themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column(0), batch.column(1), strict=True):
                before, rows = 0, []
                for offset, length, doc_id, ids in frames(data.as_py()):
                    crc = zlib.crc32(ids.astype("<u4").tobytes())
                    rows.append((doc_id, file.as_py(), offset, length, before, len(ids), crc))
                    before += len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), INDEX_TYPES, strict=True)], INDEX_NAMES
                    )

    files = spark.read.format("binaryFile").load(f"{path}/records")
    return files.filter("length > 0").select("path", "content").mapInArrow(run, INDEX)


INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]
INDEX_TYPES = [pa.string() if c.endswith("string") else pa.int64() for c in INDEX.split(", ")]


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and its ``ids`` for every record under ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                for _, _, doc_id, ids in frames(data.as_py()):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id], pa.int64()), pa.array([ids.astype("<i4")], pa.list_(pa.int32()))], ["doc_id", "ids"]
                    )

    files = spark.read.format("binaryFile").load(f"{path}/records")
    return files.filter("length > 0").select("content").mapInArrow(run, "doc_id long, ids array<int>")


def token_positions(index: DataFrame) -> DataFrame:
    """The index with ``start``: the number of ids of all documents before."""
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    starts = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start"))
    placed = index.join(starts, "file")
    return placed.withColumn("start", F.col("file_start") + F.col("file_tokens_before"))
