"""Ready-to-run jobs over a corpus folder: each takes ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``embeddings`` and
``labels``.  Every job reads its whole table and returns one digest row per
document, piece or neighbour; the operators beside this module return the
texts, spans, tokens and files themselves.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprism.llm.chunked_bpe import encode_and_decode
from loadprism.llm.language_id import fit_languages, predict_languages
from loadprism.llm.license_scan import scan_licenses
from loadprism.llm.line_runs import drop_repeated_lines
from loadprism.llm.packing import pack_documents
from loadprism.llm.personal_data import BASE_KINDS, find_personal_data
from loadprism.llm.posting_index import nearest_neighbours
from loadprism.llm.quality_classifier import fit_quality, score_quality
from loadprism.llm.quality_rules import clean_documents
from loadprism.llm.text_encoder import tokenizer_file
from loadprism.llm.token_alignment import align_tokens
from loadprism.llm.token_records import token_positions, write_token_records
from loadprism.llm.vector_codes import encode_vectors
from loadprism.llm.weighted_minhash import near_duplicate_groups
from loadprism.session import run_folder
from loadprism.sources.tables import read_table


def _fold(folds: int) -> Column:
    """Number of the fold that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first cleaning verdict and text counts per document, to choose what to train on."""
    cleaned = clean_documents(read_table(spark, data_dir, "documents"))
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return cleaned.select(*columns, "n_lines_removed")


def chunked_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text per document, to prove that reusing
    chunks changes no id."""
    encoded = encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.drop("ids")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of each document's ids in the written record files."""
    index = write_token_records(
        read_table(spark, data_dir, "documents"),
        run_folder(spark, "token_records"),
        tokenizer_file("word_bpe_49k.json"),
        end_id=2,
    )
    placed = token_positions(index)
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score per document; a quarter of the labels is held out to measure it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_quality(docs, labels.filter(_fold(4) != 2))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language per document; a third of the documents is held out to measure it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.filter(_fold(3) != 1))
    found = predict_languages(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, to leave out what may not be used."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    spans = F.transform("licenses", lambda m: F.concat_ws(":", m["name"], m["start"], m["end"]))
    return found.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join(F.array_distinct("licenses.name"), ",").alias("licenses"),
        F.array_join(spans, ",").alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data per document, to check what redaction removes."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [
        F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-equal texts that each document belongs to, to keep one of each."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector, to inspect an embedding and the index."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in each document, and how common the linked id pairs
    are in the corpus, to carry a model over from one vocabulary to the other."""
    docs = read_table(spark, data_dir, "documents")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per document, how many of them other documents repeat, and a digest of what stays."""
    found = drop_repeated_lines(read_table(spark, data_dir, "documents"), run_folder(spark, "line_runs"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code and error of each embedding, with the error per label, to see which kinds
    of vectors the codebooks serve badly."""
    codes, codebooks = encode_vectors(read_table(spark, data_dir, "embeddings"))
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    written = ",".join(map(str, codebooks.ravel().tolist()))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(written.encode()).hexdigest()).alias("codebooks_sha256"),
    )
