"""Parquet tables of a trace folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``{data_dir}/{name}.parquet`` as a DataFrame (schema from the files)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_task_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed usage records, one row per task and measurement window."""
    return read_table(spark, data_dir, "task_usage")
