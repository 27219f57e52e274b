"""Record projections: pick and type the trace columns, derive duration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadprism.functions.columns import filled_metric
from loadprism.schema import METRICS


def usage_records(trace: DataFrame) -> DataFrame:
    """Typed usage records, one per input row, repeats kept.

    job_id, start_time and end_time as given; duration = end - start (zero and
    negative kept); a missing metric is 0.0 and NaN stays NaN; every record
    starts at class 1.  Other input columns are dropped, so the Parquet scan
    reads only the 13 columns used.
    """
    return trace.select(
        "job_id",
        "start_time",
        "end_time",
        (F.col("end_time") - F.col("start_time")).alias("duration"),
        *[filled_metric(m) for m in METRICS],
        F.lit(1).alias("record_class"),
    )


def usage_in_seconds(trace: DataFrame, divisor: int = 1000) -> DataFrame:
    """Alternative projection: job id, duration divided by ``divisor`` and
    truncated toward zero (-1999 gives -1 for 1000), filled metrics, class 1."""
    if divisor == 0:
        raise ValueError("divisor must be non-zero")
    # ``div`` truncates toward zero, unlike floor division.
    duration = F.expr(f"(end_time - start_time) div {int(divisor)}").cast("bigint")
    return trace.select(
        "job_id",
        duration.alias("duration"),
        *[filled_metric(m) for m in METRICS],
        F.lit(1).alias("record_class"),
    )
