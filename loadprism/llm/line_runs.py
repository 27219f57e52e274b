"""Lines repeated over many documents, found in levelled sorted runs of line hashes.

A batch of documents gives one sorted run: per line its hash, how many documents hold
it and the largest document id among them.  Lines that a run already knows to be
repeated, under a larger id, are left out by an anti-join, so common lines don't
fill run after run.  When a level has ``RUNS_PER_LEVEL`` runs they are merged into one
of the next level, so a line is rewritten once a level and not once a batch.

A line's key is the line without white space at its ends, A to Z in lower case; keys
under ``MIN_CHARS`` characters never count.  Null and empty texts are one empty line.
Every row counts as a document; rows that share an id keep or lose a line together, and
rows without an id lose all repeated lines.  An empty table gives an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprism.manifest import Manifest
from loadprism.session import materialize

MIN_CHARS = 20
#: Documents that must hold a line before it counts as repeated.
MIN_DOCUMENTS = 3
RUNS_PER_LEVEL = 4
RUN = "line binary, documents long, keeper long"
BLANKS = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """Per line of a text, the hash of its key, or null if the key is too short."""

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(BLANKS))
        lower = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
        return F.when(F.length(bare) >= MIN_CHARS, F.md5(lower.cast("binary")))

    return F.transform(F.split(text, "\n", -1), key)


class LineRuns:
    """The runs under ``root``; they stay there for later batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.manifest = Manifest(spark, root)

    def _write(self, run: DataFrame) -> str:
        folder = self.manifest.new_folder()
        run.select("line", "documents", "keeper").sortWithinPartitions("line").write.parquet(self.manifest.path(folder))
        return folder

    def _level(self, level: int) -> list[str]:
        return [name for name in self.manifest.parts if name.startswith(f"{level}/")]

    def add(self, docs: DataFrame, batch: str) -> None:
        """Add the lines of (``doc_id``, ``text``) rows; a batch added before changes nothing."""
        if batch in self.manifest.batches:
            return
        lines = docs.select("doc_id", F.explode(F.array_distinct(line_keys(F.col("text")))).alias("line")).filter("line is not null")
        own = lines.groupBy(F.unhex("line").alias("line")).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        known = self.manifest.read(RUN).filter(F.col("documents") >= MIN_DOCUMENTS)
        known = known.select(F.col("line").alias("known"), F.col("keeper").alias("known_keeper"))
        covered = (F.col("line") == F.col("known")) & (F.coalesce("keeper", F.lit(-(1 << 63))) <= F.col("known_keeper"))
        self.manifest.commit(batch, {f"0/{batch}": self._write(own.join(known, covered, "left_anti"))})
        level = 0
        while len(full := self._level(level)) >= RUNS_PER_LEVEL:
            merged = self._write(self._merged(self.manifest.read(RUN, full)))
            self.manifest.commit(f"merge {level}/{batch}", {f"{level + 1}/{batch}": merged, **dict.fromkeys(full)})
            level += 1

    def _merged(self, runs: DataFrame) -> DataFrame:
        return runs.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def repeated(self) -> DataFrame:
        """``line, documents, keeper`` of the lines that at least ``MIN_DOCUMENTS`` documents hold."""
        return self._merged(self.manifest.read(RUN)).filter(F.col("documents") >= MIN_DOCUMENTS)


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: the texts without repeated lines, except in
    the document that keeps them.

    Only the numbers of the lines to drop meet the texts, which are shuffled once.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    mark = F.xxhash64("text")
    lines = docs.select("doc_id", mark.alias("mark"), F.posexplode(line_keys(F.col("text"))).alias("number", "line"))
    lines = lines.filter("line is not null").withColumn("line", F.unhex("line"))
    lost = lines.join(repeated, "line").filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    lost = lost.groupBy(F.col("doc_id").alias("of"), "mark").agg(F.sort_array(F.collect_set("number")).alias("lost"))
    found = docs.withColumn("own_mark", mark).join(lost, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("own_mark") == F.col("mark")), "left")
    found = found.select("doc_id", F.split("text", "\n", -1).alias("lines"), F.coalesce("lost", F.array().cast("array<int>")).alias("lost"))
    # What lies between one dropped line and the next stays.
    edges = F.concat(F.array(F.lit(-1)), "lost", F.array(F.size("lines")))
    found = found.withColumn("edges", edges)
    stretch = F.expr("transform(sequence(0, size(lost)), i -> slice(lines, edges[i] + 2, edges[i + 1] - edges[i] - 1))")
    kept = F.when(F.size("lost") == 0, F.col("lines")).otherwise(F.flatten(stretch))
    return found.select(
        "doc_id",
        F.array_join(kept, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("lost").cast("long").alias("n_dropped"),
    )


def drop_repeated_lines(
    docs: DataFrame, root: str, batches: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add all documents to the runs under ``root`` in batches, then drop their repeated lines.

    Batches are ranges of ids, the largest first, so that the document that keeps a
    line is known early.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = LineRuns(docs.sparkSession, root)
    shares = [n / batches for n in range(1, batches)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares)).first()[0] or []), reverse=True)
    above = F.lit(True)
    for number, bound in enumerate([*bounds, None]):
        reached = F.lit(True) if bound is None else F.coalesce(F.col("doc_id") > bound, F.lit(False))
        runs.add(docs.filter(above & reached), f"batch-{number}")
        above = ~reached
    return without_lines(docs, materialize(runs.repeated(), "repeated_lines"))
