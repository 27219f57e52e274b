"""Writers: text folders of part files and Parquet tables, never overwriting."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_lines(lines: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a ``value`` column as a folder of text part files.

    Fails if ``path`` already exists.  With ``partition_by`` the lines go to one
    sub-folder per value of that column, in few files each.
    """
    if partition_by:
        writer = lines.select(partition_by, "value").hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = lines.select("value").write
    writer.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a Parquet table; fails if ``path`` already exists.

    With ``partition_by`` rows are gathered by that column first, large values split
    over several tasks, so that a value gets few files.
    """
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = df.write
    writer.mode("errorifexists").parquet(path)


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def refuse_existing(spark, path: str) -> None:
    """Raise if ``path`` already exists, before any work is done."""
    if path_exists(spark, path):
        raise FileExistsError(f"output location already exists: {path}")
