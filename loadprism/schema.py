"""Column names, CSV field positions and feature order shared by every module."""

from __future__ import annotations

# The ten usage metrics, in the order every output lists them.
METRICS: tuple[str, ...] = (
    "cpu_mean",
    "cpu_max",
    "mem_mean",
    "mem_max",
    "mem_assigned",
    "cache_total",
    "cache_unmapped",
    "disk_space_mean",
    "io_mean",
    "io_max",
)

# The 12 clustering features: duration, the ten metrics, then the job class.
FEATURES: tuple[str, ...] = ("duration", *METRICS, "job_class")

# Zero-based field positions in a headerless usage CSV line
# (start, end, job, then the metrics as the trace exporter writes them).
CSV_POSITIONS: dict[str, int] = {
    "start_time": 0,
    "end_time": 1,
    "job_id": 2,
    "cpu_mean": 5,
    "mem_mean": 6,
    "mem_assigned": 7,
    "cache_unmapped": 8,
    "cache_total": 9,
    "mem_max": 10,
    "io_mean": 11,
    "disk_space_mean": 12,
    "cpu_max": 13,
    "io_max": 14,
}

# Metric columns checked by the data-quality profile: the ten metrics plus the
# extra per-record figures the typed trace carries.
QUALITY_COLUMNS: tuple[str, ...] = (*METRICS, "cpi", "mai", "sampled_cpu")

WINDOW_KEY: tuple[str, ...] = ("job_id", "start_time", "end_time")

# Trace time 0 as microseconds since the Unix epoch (2026-10-01 00:00:00 UTC).
TRACE_EPOCH_MICROS = 1_790_812_800_000_000
MICROS_PER_SECOND = 1_000_000
FIVE_MINUTES_MICROS = 300 * MICROS_PER_SECOND
DAY_MICROS = 86_400 * MICROS_PER_SECOND

# Default number of clusters and sample seed of the profiling job.
DEFAULT_K = 18
DEFAULT_SEED = 42
