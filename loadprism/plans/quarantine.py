"""Validation with a quarantine: rejected lines are kept, with their reason.

Rejections are written as a Parquet table before anything else reads them, and
the returned frames read that table back, so the report and the stored
quarantine are the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadprism.plans.profiling import profile
from loadprism.sinks import write_table
from loadprism.sources.lines import line_rejections, parse_usage_lines


def quarantine_lines(spark: SparkSession, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write every line that fails validation, with its reason, to
    ``quarantine_path`` (refusing an existing folder) and return those rows."""
    write_table(line_rejections(lines), quarantine_path)
    return spark.read.parquet(quarantine_path)


def lenient_line_profiles(spark: SparkSession, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Job profiles of every line that validates; the others are quarantined.

    Reads every exported file, whatever its name; a line present in two files
    counts twice.
    """
    quarantine_lines(spark, lines, quarantine_path)
    records = parse_usage_lines(lines, strict=False).drop("file_name", "line_no")
    return profile(records).jobs
