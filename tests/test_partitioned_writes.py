"""Partitioned outputs come in few files."""

from __future__ import annotations

from pyspark.sql import functions as F

from loadprism.sinks import write_table, write_text_lines


def test_each_value_gets_one_file_when_small(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).select((F.col("id") % 5).alias("cluster_id"), F.col("id").cast("string").alias("value"))
    write_table(rows, f"{tmp_path}/table", partition_by="cluster_id")
    write_text_lines(rows, f"{tmp_path}/text", partition_by="cluster_id")
    assert len(list(tmp_path.glob("table/cluster_id=*/part-*"))) == 5
    assert len(list(tmp_path.glob("text/cluster_id=*/part-*"))) == 5
    assert spark.read.parquet(f"{tmp_path}/table").count() == 400
