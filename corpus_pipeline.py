"""Corpus preparation in stages, from raw documents to packed training sequences.

Every stage takes all documents that the one before it kept and returns
documents with the same columns; the last returns the pieces of the sequences.
``text`` and ``n_chars`` follow what a stage does to a text, ``lang`` becomes the
predicted language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprism.llm.language_id import fit_languages, predict_languages
from loadprism.llm.packing import pack_documents
from loadprism.llm.personal_data import redact_documents
from loadprism.llm.quality_rules import clean_documents
from loadprism.llm.text_encoder import tokenizer_file
from loadprism.llm.weighted_minhash import near_duplicate_groups
from loadprism.session import materialize
from loadprism.sources.tables import read_table

#: Documents whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.4


def _rows(df: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The carried rows with some columns replaced."""
    return df.select(*[changed[c].alias(c) if c in changed else F.col(f"row.`{c}`") for c in columns])


def keep_clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that failed them."""
    kept = clean_documents(docs, row=F.struct("*")).filter("kept")
    return _rows(kept, docs.columns, text=F.col("text"), n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    found = predict_languages(docs, fit_languages(docs), row=F.struct("*"))
    kept = found.filter((F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return _rows(kept, docs.columns, lang=F.col("lang_pred"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.  Rows that
    repeat an id and its text give one row; rows without an id stay."""
    rest = near_duplicate_groups(docs).filter("doc_id != group_id").select("doc_id").distinct()
    kept = docs.join(rest, "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"), "repeated_ids")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids, placed in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_clean_lines),
    ("language id", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, each to what the one before it kept."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
