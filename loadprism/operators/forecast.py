"""Forecast of a running job's total CPU usage from its first minutes.

A linear model of the total's logarithm is fitted by least squares.  Spark sums the
products of the features over the training jobs; only that small matrix reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadprism.functions.columns import is_finite
from loadprism.schema import DEFAULT_SEED, FIVE_MINUTES_MICROS

#: What a job's early records tell about it; sums over them, and the number of records.
EARLY_SUMS = ("cpu_mean", "cpu_max", "mem_mean", "mem_assigned")
EARLY = ("n_early", *[f"early_{m}" for m in EARLY_SUMS])
#: Share of the training jobs added to the diagonal, so that features that depend on each
#: other still give one solution.
RIDGE = 1e-3


def early_usage(trace: DataFrame, early_micros: int = FIVE_MINUTES_MICROS) -> DataFrame:
    """Per job with later records and a positive, finite total: ``job_id, actual_cpu`` and the
    EARLY columns, from records that start within ``early_micros`` of its first.

    Records are summed per (job, start) before they meet their job's first start, so that a
    job with very many records brings few rows.
    """
    value = {m: F.when(is_finite(F.col(m)), F.col(m)).otherwise(0.0) for m in EARLY_SUMS}
    starts = trace.groupBy("job_id", "start_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce("cpu_mean", F.lit(0.0))).alias("cpu"),
        *[F.sum(value[m]).alias(m) for m in EARLY_SUMS],
    )
    first = trace.groupBy("job_id").agg(F.min("start_time").alias("first_start"))
    is_early = F.col("start_time") < F.col("first_start") + int(early_micros)

    def early(column: str) -> Column:
        return F.sum(F.when(is_early, F.col(column)).otherwise(0))

    jobs = starts.join(first, "job_id").groupBy("job_id").agg(
        F.sum("cpu").alias("actual_cpu"),
        F.bool_or(~is_early).alias("goes_on"),
        early("n").cast("double").alias("n_early"),
        *[early(m).alias(f"early_{m}") for m in EARLY_SUMS],
    )
    return jobs.filter(F.col("goes_on") & is_finite(F.col("actual_cpu")) & (F.col("actual_cpu") > 0)).drop("goes_on")


def is_test_job(seed: int = DEFAULT_SEED) -> Column:
    """A quarter of the jobs, by a hash of seed and job id."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("job_id").cast("string"))).substr(1, 1).isin("0", "1", "2", "3")


def _features() -> list[Column]:
    """1 and the logarithms of the EARLY columns; the small constant keeps unused jobs finite."""
    return [F.lit(1.0), *[F.log(F.greatest(F.col(c), F.lit(0.0)) + 1e-4) for c in EARLY]]


def fit_totals(training: DataFrame) -> tuple[list[float], float, float]:
    """Weights of the features, and the least and greatest logarithm of a total seen."""
    x, y = _features(), F.log("actual_cpu")
    products = [F.sum(a * b) for i, a in enumerate(x) for b in x[i:]]
    row = training.agg(F.count(F.lit(1)), F.min(y), F.max(y), *[F.sum(a * y) for a in x], *products).first()
    n, low, high = row[:3]
    if not n:
        return [0.0] * len(x), 0.0, 0.0
    matrix = np.zeros((len(x), len(x)))
    matrix[np.triu_indices(len(x))] = row[3 + len(x) :]
    matrix += np.triu(matrix, 1).T + RIDGE * n * np.diag([0.0, *[1.0] * len(EARLY)])
    return np.linalg.solve(matrix, np.array(row[3 : 3 + len(x)])).tolist(), low, high


def forecast_job_cpu(jobs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``job_id, actual_cpu, predicted_cpu`` of the test jobs among :func:`early_usage` rows.

    The other jobs train the model; of a test job only the early records are used.
    Predictions stay within the totals seen in training.
    """
    weights, low, high = fit_totals(jobs.filter(~is_test_job(seed)))
    logarithm = sum((F.lit(w) * x for w, x in zip(weights, _features(), strict=True)), F.lit(0.0))
    predicted = F.exp(F.least(F.greatest(logarithm, F.lit(low)), F.lit(high)))
    return jobs.filter(is_test_job(seed)).select("job_id", "actual_cpu", predicted.alias("predicted_cpu"))
