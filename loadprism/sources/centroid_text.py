"""Saved centroid text, one cluster per line: ``(id,[[v1,...,v12], [...]])``.

Each vector holds duration, the ten metrics and the job class; a line carries
one to three vectors in ascending class order, separated by ``", "``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprism.schema import FEATURES

_NUMBER = r"(-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)"
_VECTOR = rf"\[{_NUMBER}(,{_NUMBER}){{11}}\]"
LINE_PATTERN = rf"^\((-?[0-9]+),\[({_VECTOR}(, {_VECTOR})*)\]\)\z"


def read_saved_centroid_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Saved part files as ``file_name, value`` lines."""
    return spark.read.text(glob).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )


def parse_saved_centroids(lines: DataFrame) -> DataFrame:
    """One row per saved vector; a malformed line fails the query.

    Columns: file_name, line_no, vector_index, run (the ``run-*`` path
    component), cluster_id, the eleven measures and job_class (integer).
    """
    value = F.col("value")
    checked = lines.filter(
        F.when(value.rlike(LINE_PATTERN), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed saved centroid line: "), F.coalesce(value, F.lit("null"))))
        )
    )
    body = F.regexp_extract(value, r"^\(-?[0-9]+,\[\[(.*)\]\]\)$", 1)
    vectors = F.split(body, r"\], \[", -1)
    keep = [c for c in ("file_name", "line_no") if c in lines.columns]
    exploded = checked.select(
        *keep,
        F.regexp_extract(F.col("file_name"), r"(^|/)(run-[^/]*)", 2).alias("run"),
        F.regexp_extract(value, r"^\((-?[0-9]+),", 1).cast("int").alias("cluster_id"),
        F.posexplode(vectors).alias("vector_index", "vector"),
    )
    nums = F.split(F.col("vector"), ",", -1)
    measures = [F.get(nums, i).cast("double").alias(f) for i, f in enumerate(FEATURES[:-1])]
    cls = F.get(nums, len(FEATURES) - 1).cast("double")
    return exploded.select(
        *keep,
        F.col("vector_index").cast("int").alias("vector_index"),
        F.nullif(F.col("run"), F.lit("")).alias("run"),
        "cluster_id",
        *measures,
        F.when(F.isnan(cls) | (F.abs(cls) == F.lit(float("inf"))), F.lit(None))
        .otherwise(cls.cast("int"))
        .alias("job_class"),
    )
