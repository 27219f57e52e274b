"""Raw usage CSV lines: validation and parsing by fixed field positions.

Lines are headerless, comma-separated and unquoted, with a varying number of
fields.  ``spark.read.csv`` fits neither way: FAILFAST rejects ragged rows and
PERMISSIVE silently nulls bad numbers, so lines are read as text, split once on
every comma and checked with regular expressions before any cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprism.schema import CSV_POSITIONS, METRICS

# An integer time: optional minus sign and digits, nothing else, not even a line end.
TIME_PATTERN = r"^-?[0-9]+\z"
# A metric: decimal or exponent number, or NaN.
METRIC_PATTERN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"

REASONS = ("blank", "too_few_fields", "bad_start_time", "bad_end_time", "bad_metric")


def _valid_line_pattern() -> str:
    """One pattern that accepts only lines every check passes: two integer
    times of at most 18 digits, a job id, two unread fields, metrics 5 to 14 each empty or a
    number, and anything after them."""
    number = METRIC_PATTERN[1:-2]
    tail = "(,.*)?"
    for _ in range(len(METRICS)):
        tail = f"(,({number})?{tail})?"
    tail = f"(,[^,]*(,[^,]*{tail})?)?"
    return rf"^-?[0-9]{{1,18}},-?[0-9]{{1,18}},[^,]*{tail}\z"


VALID_LINE_PATTERN = _valid_line_pattern()


def read_usage_text(spark: SparkSession, glob: str) -> DataFrame:
    """Lines of the files matching ``glob`` as ``file_name, value``."""
    return spark.read.text(glob).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )


def csv_lines(lines: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Keep only lines of files whose name ends in ``suffix`` (the input glob)."""
    return lines.filter(F.col("file_name").endswith(suffix))


def _fields(value: Column) -> Column:
    return F.split(value, ",", -1)


def _field(fields: Column, name: str) -> Column:
    return F.get(fields, CSV_POSITIONS[name])


def _bad_time(field: Column) -> Column:
    """Whether a time is no integer or does not fit a BIGINT."""
    return ~field.rlike(TIME_PATTERN) | field.try_cast("bigint").isNull()


def rejection_reason(value: Column, fields: Column | None = None) -> Column:
    """The first failing check of a line, or null when the line parses.

    ``fields`` is the line already split on commas, when the caller has it.
    """
    fields = _fields(value) if fields is None else fields
    metric_bad = [
        F.coalesce(
            (_field(fields, m) != "") & ~_field(fields, m).rlike(METRIC_PATTERN),
            F.lit(False),
        )
        for m in METRICS
    ]
    any_metric_bad = metric_bad[0]
    for b in metric_bad[1:]:
        any_metric_bad = any_metric_bad | b
    # One pattern settles the common case; the checks in order name the reason.
    return (
        F.when(value.rlike(VALID_LINE_PATTERN), F.lit(None).cast("string"))
        .when(value.rlike(r"^\s*$"), F.lit("blank"))
        .when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(_bad_time(_field(fields, "start_time")), F.lit("bad_start_time"))
        .when(_bad_time(_field(fields, "end_time")), F.lit("bad_end_time"))
        .when(any_metric_bad, F.lit("bad_metric"))
    )


def line_rejections(lines: DataFrame) -> DataFrame:
    """Lines that fail validation, with ``reason``; lines that pass give no row.

    ``line_no`` is kept where the lines have it; files read as text do not.
    """
    keep = [c for c in ("file_name", "line_no", "value") if c in lines.columns]
    return (
        lines.select(*keep, _fields(F.col("value")).alias("_fields"))
        .select(*keep, rejection_reason(F.col("value"), F.col("_fields")).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def _typed_record(fields: Column) -> list[Column]:
    start = _field(fields, "start_time").cast("bigint")
    end = _field(fields, "end_time").cast("bigint")
    metrics = [
        F.coalesce(F.nullif(_field(fields, m), F.lit("")).cast("double"), F.lit(0.0)).alias(m)
        for m in METRICS
    ]
    return [
        _field(fields, "job_id").alias("job_id"),
        start.alias("start_time"),
        end.alias("end_time"),
        (end - start).alias("duration"),
        *metrics,
        F.lit(1).alias("record_class"),
    ]


def parse_usage_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Typed usage records from CSV lines, one row per line.

    With ``strict`` a malformed line fails the query (the check sits in a
    filter, so column pruning cannot skip it); otherwise malformed lines are
    dropped, and :func:`line_rejections` reports them.
    """
    # Split each line once; the checks and the casts read the same array.
    keep = [c for c in ("file_name", "line_no") if c in lines.columns]
    split_lines = lines.select(*keep, "value", _fields(F.col("value")).alias("_fields"))
    reason = rejection_reason(F.col("value"), F.col("_fields"))
    if strict:
        where_from = [
            F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in ("file_name", "line_no") if c in lines.columns
        ]
        where = F.when(reason.isNull(), F.lit(True)).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("malformed usage line "),
                    F.concat_ws(":", *where_from),
                    F.lit(" ("),
                    reason,
                    F.lit("): "),
                    F.col("value"),
                )
            )
        )
    else:
        where = reason.isNull()
    return split_lines.filter(where).select(*keep, *_typed_record(F.col("_fields")))
