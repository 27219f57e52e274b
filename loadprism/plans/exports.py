"""Load exported usage files into one typed table, each file once.

The table holds a row per distinct record and how many lines gave it, split by trace day.
A load reads only files that no earlier load finished, rewrites only the days that their
records belong to, and sets rejected lines aside with the reason.  Records, files and
rejected lines of a load count together or not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprism.operators.quality import time_bucket
from loadprism.plans.incremental import KeyedState, StateSpec
from loadprism.schema import CSV_POSITIONS, DAY_MICROS, METRICS
from loadprism.sinks import write_table
from loadprism.sources.lines import TIME_PATTERN, rejection_reason

#: Integer fields of a line; all but the times may be empty.
INTEGERS = {"job_id": 2, "task_index": 3, "machine_id": 4, "start_time": 0, "end_time": 1}
VALUES = (*INTEGERS, *METRICS)


def _records(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*VALUES).agg(F.count(F.lit(1)).alias("n_lines"))


def _table(rows: DataFrame) -> DataFrame:
    return rows.select(*VALUES, time_bucket("start_time", DAY_MICROS).alias("trace_day"), "n_lines")


EXPORTED_RECORDS = StateSpec(
    keys=VALUES, merged={"n_lines": F.sum}, at="start_time", partials=_records, result=_table, folders=1
)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed values, or with the ``reason`` why it has none."""

    def field(position: int) -> Column:
        return F.nullif(F.get("fields", F.lit(position)), F.lit(""))

    def bad(value: Column) -> Column:
        return F.coalesce(~value.rlike(TIME_PATTERN) | value.try_cast("bigint").isNull(), F.lit(False))

    bad_number = F.lit(False)
    for name in ("job_id", "task_index", "machine_id"):
        bad_number |= bad(field(INTEGERS[name])) & field(INTEGERS[name]).isNotNull()
    reason = F.coalesce(rejection_reason(F.col("value"), F.col("fields")), F.when(bad_number, "bad_id"))
    split = lines.withColumn("fields", F.split("value", ",", -1)).withColumn("reason", reason)
    return split.select(
        *lines.columns,
        "reason",
        *[field(at).try_cast("bigint").alias(name) for name, at in INTEGERS.items()],
        *[field(CSV_POSITIONS[m]).try_cast("double").alias(m) for m in METRICS],
    )


class UsageTable:
    """The loaded records under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.state = KeyedState(spark, root, EXPORTED_RECORDS)

    def _parts(self, kind: str, schema: str) -> DataFrame:
        manifest = self.state.manifest
        return manifest.read(schema, [name for name in manifest.parts if name.startswith(f"{kind}/")])

    def files(self) -> DataFrame:
        """Names of the files loaded so far."""
        return self._parts("files", "file_name string")

    def rejected(self) -> DataFrame:
        """Rejected lines of all loads: ``file_name, value, reason``."""
        return self._parts("rejected", "file_name string, value string, reason string")

    def records(self) -> DataFrame | None:
        """All records with ``trace_day`` and ``n_lines`` (None before the first load)."""
        return self.state.result()

    def load(self, lines: DataFrame) -> DataFrame:
        """Load (``file_name``, ``value``) lines of whole files; lines of files loaded before are
        skipped.  Returns all records of the table."""
        manifest, name = self.state.manifest, uuid.uuid4().hex
        staged = manifest.path(manifest.new_folder())
        fresh = lines.select("file_name", "value").join(self.files(), "file_name", "left_anti")
        typed_lines(fresh).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).write.parquet(staged)
        read = self.spark.read.parquet(staged)
        if read.isEmpty() and manifest.batches:
            return self.records()
        folders = {f"files/{name}": manifest.new_folder(), f"rejected/{name}": manifest.new_folder()}
        write_table(read.select("file_name").distinct(), manifest.path(folders[f"files/{name}"]))
        rejected = read.filter("reason is not null").select("file_name", "value", "reason")
        write_table(rejected, manifest.path(folders[f"rejected/{name}"]))
        manifest.commit(name, self.state.merge(read.filter("reason is null")) | folders)
        return self.records()

    def load_files(self, glob: str) -> DataFrame:
        """Load every file that ``glob`` matches; files loaded before are not opened."""
        matched = self.spark.read.format("binaryFile").load(glob).select("path", F.col("_metadata.file_path").alias("file_name"))
        new = [r.path for r in matched.join(self.files(), "file_name", "left_anti").select("path").collect()]
        if not new and self.state.manifest.batches:
            return self.records()
        text = self.spark.read.text(new) if new else self.spark.read.text(glob).filter(F.lit(False))
        return self.load(text.select(F.col("_metadata.file_path").alias("file_name"), "value"))
