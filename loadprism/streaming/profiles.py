"""Streaming profiles: micro-batches merged into keyed state.

Each micro-batch goes through ``foreachBatch`` into a
:class:`~loadprism.plans.incremental.KeyedState`, recorded under the batch id.
Spark's checkpoint tracks which files were read; the state's own record makes the merge
idempotent, so a batch replayed after a stop is not counted twice.  No
watermark is set: a record arriving days late still updates its job or window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadprism.operators import capacity, rollups
from loadprism.operators.prepare import usage_records
from loadprism.plans.incremental import CLUSTER_LOAD, JOB_PROFILES, KeyedState, StateSpec
from loadprism.sources.lines import parse_usage_lines


#: Bytes of files that a micro-batch takes, unless told a number of files: every batch has a
#: fixed cost, so many small files share one.
BATCH_BYTES = 1 << 30

#: Batch that gives a stream without any rows its empty result.
NO_INPUT = "no-input"


def _run(
    spark: SparkSession,
    stream: DataFrame,
    spec: StateSpec,
    to_records: Callable[[DataFrame], DataFrame],
    state_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> KeyedState:
    state = KeyedState(spark, state_root, spec)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The id stays with the checkpoint over restarts; a new checkpoint counts batches from 0 again.
        checkpoint_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        merged = {b.partition("/")[0] for b in state.finished()} - {NO_INPUT}
        if merged - {f"checkpoint={checkpoint_id}"}:
            raise ValueError(f"{state_root} holds the state of another checkpoint than {checkpoint}")
        state.apply(to_records(batch), f"checkpoint={checkpoint_id}/micro-batch={batch_id}")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if state.result() is None:
            state.apply(to_records(spark.createDataFrame([], stream.schema)), NO_INPUT)
    return state


def _batch_limit(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}


def read_usage_stream(
    spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files of typed trace records as they land in ``landing``."""
    return spark.readStream.schema(schema).options(**_batch_limit(files_per_batch)).parquet(landing)


def read_line_stream(
    spark: SparkSession, landing: str, suffix: str = "*.csv", files_per_batch: int | None = None
) -> DataFrame:
    """Whole CSV files landing anywhere under ``landing`` as ``file_name, value``;
    files not matching ``suffix`` are never read."""
    return (
        spark.readStream.format("text")
        .option("pathGlobFilter", suffix)
        .option("recursiveFileLookup", "true")
        .options(**_batch_limit(files_per_batch))
        .load(landing)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    )


def stream_job_profiles(spark: SparkSession, stream: DataFrame, state_root: str, checkpoint: str) -> DataFrame:
    """Job profiles kept current from a stream of typed trace records."""
    return _run(spark, stream, JOB_PROFILES, usage_records, state_root, checkpoint).result()


def stream_class_counts(spark: SparkSession, stream: DataFrame, state_root: str, checkpoint: str) -> DataFrame:
    """Jobs per class kept current from a stream of typed trace records."""
    return rollups.class_counts(stream_job_profiles(spark, stream, state_root, checkpoint))


def stream_cluster_load(spark: SparkSession, stream: DataFrame, state_root: str, checkpoint: str) -> DataFrame:
    """Load per five-minute trace window kept current from a record stream."""
    return _run(spark, stream, CLUSTER_LOAD, lambda df: df, state_root, checkpoint).result()


MACHINE_PERIODS = StateSpec(
    keys=("machine_id", "bucket"),
    merged={"started_at": F.min, "ended_at": F.max, "n_records": F.sum},
    at="bucket",
    partials=capacity.reported_hours,
    result=capacity.machine_periods,
)


def stream_machine_periods(spark: SparkSession, stream: DataFrame, state_root: str, checkpoint: str) -> DataFrame:
    """Periods in which each machine reports without an hour of silence, kept current from a
    stream of typed trace records.  A record that comes days late may join two periods."""
    return _run(spark, stream, MACHINE_PERIODS, lambda df: df, state_root, checkpoint).result()


def stream_line_profiles(spark: SparkSession, stream: DataFrame, state_root: str, checkpoint: str) -> DataFrame:
    """Job profiles kept current from CSV files landing in an export folder;
    a malformed line stops the stream."""

    def records(batch: DataFrame) -> DataFrame:
        return parse_usage_lines(batch, strict=True).drop("file_name", "line_no")

    return _run(spark, stream, JOB_PROFILES, records, state_root, checkpoint).result()
