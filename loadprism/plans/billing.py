"""Bills of CPU and memory use per trace day and owner, kept in a ledger.

A day is billed once, some time after its end, for the records loaded by then.  Records
loaded later are billed as corrections, which never change a first bill.  Every run adds
one set of entries, whole or not at all, and none for what earlier runs billed, so bills do
not depend on when or how often runs took place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprism.functions.columns import is_finite
from loadprism.manifest import Manifest
from loadprism.operators.attempts import latest_before
from loadprism.operators.quality import HOUR_MICROS, first_deliveries, time_bucket
from loadprism.schema import DAY_MICROS, TRACE_EPOCH_MICROS
from loadprism.session import materialize

ENTRIES = "day long, user_name string, is_first boolean, n_records long, cpu_hours double, mem_hours double"


def owner_changes(events: DataFrame) -> DataFrame:
    """``job_id, at, user_name``: who owned a job from a time on; of several names at that time
    the last in code point order counts."""
    named = events.filter("user_name is not null").groupBy("job_id", F.col("event_time").alias("at"))
    return named.agg(F.max("user_name").alias("user_name"))


def _hours(metric: str) -> Column:
    valid = is_finite(F.col(metric)) & (F.col("end_time") > F.col("start_time"))
    return F.when(valid, F.col(metric) * (F.col("end_time") - F.col("start_time")) / HOUR_MICROS).otherwise(0.0)


class UsageLedger:
    """The bills under ``root``; a day's first bill takes records loaded up to ``grace_micros``
    after its end."""

    def __init__(self, spark: SparkSession, root: str, grace_micros: int = DAY_MICROS):
        self.manifest = Manifest(spark, root)
        self.grace = int(grace_micros)

    def billed_until(self) -> int | None:
        """Load time, as trace time, up to which records are billed."""
        return max(map(int, self.manifest.batches), default=None)

    def all_loaded(self, trace: DataFrame) -> int | None:
        """The first time at which every record is loaded and every day can be billed."""
        closes = (time_bucket("start_time", DAY_MICROS) + 1) * F.lit(DAY_MICROS) + self.grace
        loaded = F.unix_micros("ingest_ts") - TRACE_EPOCH_MICROS
        return trace.agg(F.max(F.greatest(closes, loaded))).first()[0]

    def bill(self, trace: DataFrame, events: DataFrame, until: int) -> None:
        """Bill what was loaded up to ``until`` (trace time) and is due but not billed yet."""
        before = self.billed_until()
        if before is not None and until <= before:
            return
        day = time_bucket("start_time", DAY_MICROS)
        closes = (F.col("day") + 1) * F.lit(DAY_MICROS) + self.grace
        known = trace.filter(F.col("ingest_ts") <= F.timestamp_micros(F.lit(TRACE_EPOCH_MICROS + until)))
        records = first_deliveries(known).select(
            "job_id",
            F.col("start_time").alias("at"),
            day.alias("day"),
            (F.unix_micros("loaded_at") - TRACE_EPOCH_MICROS).alias("loaded"),
            _hours("cpu_mean").alias("cpu_hours"),
            _hours("mem_mean").alias("mem_hours"),
        )
        # A record is due when its day closes, or when it is loaded after that.
        due = F.greatest(closes, "loaded")
        fresh = records.filter((due <= until) & ((due > before) if before is not None else F.lit(True)))
        sums = [F.sum(c).alias(c) for c in ("n_records", "cpu_hours", "mem_hours")]
        usage = fresh.withColumn("n_records", F.lit(1)).groupBy("job_id", "at", "day", (F.col("loaded") <= closes).alias("is_first"))
        # Finding the owners takes this twice; written once, the trace is read and compared once.
        owned = latest_before(materialize(usage.agg(*sums), "usage_to_bill"), owner_changes(events), "user_name")
        folder = self.manifest.new_folder()
        owned.groupBy("day", "user_name", "is_first").agg(*sums).write.parquet(self.manifest.path(folder))
        self.manifest.commit(str(until), {f"bills/{until}": folder})

    def entries(self) -> DataFrame:
        """All first bills and corrections."""
        return self.manifest.read(ENTRIES)

    def totals(self) -> DataFrame:
        """Per day and owner: what was used in all, and what the first bill said."""
        first = [F.sum(F.when(F.col("is_first"), F.col(c)).otherwise(0.0)).alias(f"first_{c}") for c in ("cpu_hours", "mem_hours")]
        sums = [F.sum(c).alias(c) for c in ("n_records", "cpu_hours", "mem_hours")]
        return self.entries().groupBy("day", "user_name").agg(*sums, *first)
