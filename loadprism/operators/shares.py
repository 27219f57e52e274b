"""Who and what uses the compute cluster: job profiles rolled up per machine and per owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadprism.functions.columns import filled_metric
from loadprism.operators import rollups
from loadprism.schema import METRICS


def profiles_by_machine(trace: DataFrame, assignments: DataFrame) -> DataFrame:
    """Usage per machine and job cluster, with the machine's share of the cluster's records.

    Records are summed per (machine, job) before they meet the jobs' clusters, so a
    long-running job brings one row a machine to the join.  A job that ran on several
    machines counts on each.
    """
    key = ("machine_id", "job_id")
    records = trace.select(*key, "start_time", "end_time", *[filled_metric(m) for m in METRICS])
    usage = rollups.job_totals(rollups.job_windows(records, key), key)
    clusters = assignments.select(F.col("job_id").alias("_job"), F.col("cluster_id").cast("int").alias("cluster_id"))
    machines = (
        usage.join(clusters, F.col("job_id").eqNullSafe(F.col("_job")))
        .groupBy("machine_id", "cluster_id")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count(F.lit(1)).alias("n_jobs"),
            *[F.sum(c).alias(c) for c in ("duration", *METRICS)],
        )
    )
    total = F.sum("n_records").over(Window.partitionBy("cluster_id"))  # a row a machine
    return machines.withColumn("record_share", (F.col("n_records") / total).cast("double"))


def profiles_by_owner(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Job profiles summed per owner: the user named by a job's latest event that names one.

    Of several names at that time the last in code point order counts.  Jobs without a
    named event share a row with a null ``user_name``.
    """
    named = events.filter("user_name is not null").groupBy("job_id")
    owners = named.agg(F.max(F.struct("event_time", "user_name")).alias("latest")).select("job_id", "latest.user_name")
    return (
        profiles.join(owners, "job_id", "left")
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("n_jobs"), *[F.sum(c).alias(c) for c in ("duration", *METRICS)])
    )
