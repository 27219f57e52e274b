"""Ready-to-run reports over a trace folder: each takes ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``task_usage``, ``usage_lines``,
``job_events`` and ``saved_centroid_lines``.  Every function returns a DataFrame with the
columns its docstring names.  Those that write, iterate or keep state run jobs
when called; the others are lazy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprism.operators import attempts, capacity, clustering, forecast, kmeans, prepare, programs, quality, saved, shares, sweep
from loadprism.plans import batch, incremental, quarantine
from loadprism.plans.billing import UsageLedger
from loadprism.plans.exports import UsageTable
from loadprism.plans.profiling import cluster, combined_records, line_records, profile, profile_trace
from loadprism.schema import DAY_MICROS, FEATURES, METRICS
from loadprism.sinks import outputs, write_table
from loadprism.sources.centroid_text import parse_saved_centroids
from loadprism.session import materialize, run_folder
from loadprism.sources.lines import csv_lines
from loadprism.sources.tables import read_table, read_task_usage

PROFILE_COLUMNS = ("job_id", "duration", *METRICS, "job_class")
CENTROID_COLUMNS = ("cluster_id", "job_class", "n_jobs", "duration", *METRICS)


def _trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_task_usage(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_lines")


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_saved_centroids(read_table(spark, data_dir, "saved_centroid_lines"))


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_trace(_trace(spark, data_dir)).jobs


def _profile_columns(df: DataFrame) -> DataFrame:
    return df.select(*PROFILE_COLUMNS)


def _centroid_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("cluster_id").cast("int"), F.col("job_class").cast("int"), "n_jobs", "duration", *METRICS
    )


# --- records, rollups, classes -------------------------------------------


def usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed usage records (job, times, duration, filled metrics, class 1): the common
    input of every rollup."""
    return prepare.usage_records(_trace(spark, data_dir))


def usage_in_seconds(spark: SparkSession, data_dir: str, divisor: int = 1000) -> DataFrame:
    """Records with duration divided by ``divisor`` and truncated toward zero, for reports
    in coarser time units."""
    return prepare.usage_in_seconds(_trace(spark, data_dir), divisor)


def job_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and exact window: summed metrics, record count and window class; the first
    rollup and the window-level view of load."""
    return profile_trace(_trace(spark, data_dir)).windows


def job_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: duration over distinct windows, summed metrics and job class; the profile
    every clustering step uses."""
    return _profile_columns(_jobs(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of jobs per class present, to see how the workload splits into single-record,
    single-window and multi-window jobs."""
    return profile_trace(_trace(spark, data_dir)).class_counts


# --- clustering -----------------------------------------------------------


def seed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 seed jobs (seed 42) with their 12 features: the reproducible starting centres
    of the clustering."""
    return clustering.seed_jobs(_jobs(spark, data_dir))


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every job to every seed, to inspect how the clustering sees each job."""
    jobs = _jobs(spark, data_dir)
    return clustering.centroid_distances(jobs, clustering.seed_jobs(jobs))


def _assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster(_jobs(spark, data_dir)).assignments


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's nearest seed after one pass, with that distance: the job-level clustering
    result."""
    return _assignments(spark, data_dir).select("job_id", "job_class", "cluster_id", "distance")


def cluster_member_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's cluster and 12 feature values, one row per job at any cluster size, for
    tools that take clusters as a whole."""
    return _assignments(spark, data_dir).select("cluster_id", "job_id", *FEATURES)


def class_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean profile per (cluster, class) after one assignment pass: the summary the
    clustering produces."""
    return _centroid_columns(cluster(_jobs(spark, data_dir)).class_centroids)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per seed, empty clusters included, to judge whether the seeds cover the workload."""
    c = cluster(_jobs(spark, data_dir))
    return clustering.cluster_sizes(c.seeds, c.assignments)


def cluster_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and spread around the seed per non-empty cluster, to judge cluster quality."""
    return clustering.cluster_statistics(_assignments(spark, data_dir))


def nearest_seed_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest and second-nearest seed per job and their gap, to spot ambiguous assignments."""
    jobs = _jobs(spark, data_dir)
    return clustering.nearest_seed_margin(jobs, clustering.seed_jobs(jobs))


def kmeans_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final centroids and sizes of k-means run to convergence (20 passes at most), beyond
    the single pass."""
    centroids, _ = kmeans.kmeans(_jobs(spark, data_dir))
    return centroids


def kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cluster and distance of every job after k-means."""
    _, assignments = kmeans.kmeans(_jobs(spark, data_dir))
    return assignments


# --- data quality and load ------------------------------------------------


def missing_metric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and NaNs per metric column: how much of the trace the exporter lost."""
    return quality.missing_metric_counts(_trace(spark, data_dir))


def duplicate_usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once (writer retries, re-delivered files), which inflate
    sums."""
    return quality.duplicate_usage_records(_trace(spark, data_dir))


def deduplicated_job_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job profiles with repeated deliveries collapsed, to compare with the raw profiles."""
    return _profile_columns(quality.deduplicated_job_profiles(_trace(spark, data_dir)))


def invalid_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose end is not after their start: measurement windows to check at the
    source."""
    return quality.invalid_durations(_trace(spark, data_dir))


def job_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed window time against covered time per job, exposing overlaps and gaps that the
    summed duration hides."""
    return quality.job_span_report(_trace(spark, data_dir))


def late_usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records loaded more than an hour after their window ended: the late data incremental
    runs must absorb."""
    return quality.late_usage_records(_trace(spark, data_dir))


def rollup_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric totals over records, windows and jobs, to confirm that both rollups keep
    every record."""
    return quality.rollup_totals_check(_trace(spark, data_dir))


def top_jobs_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 jobs with the most records, to expose key skew before it hits a shuffle."""
    return quality.top_jobs_by_records(_trace(spark, data_dir))


def cluster_load_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster-wide records, distinct jobs, CPU and memory per five-minute window: load
    over time."""
    return quality.cluster_load_by_window(_trace(spark, data_dir))


def approx_duration_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration quantiles per job class, from mergeable sketches."""
    return quality.approx_duration_quantiles_by_class(_jobs(spark, data_dir))


def approx_distinct_jobs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct jobs per trace day, from HyperLogLog sketches."""
    return quality.approx_distinct_jobs_per_day(_trace(spark, data_dir))


def job_profiles_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage per machine within each job cluster, to spot hosts whose tasks dominate a
    cluster."""
    return shares.profiles_by_machine(_trace(spark, data_dir), _assignments(spark, data_dir))


def job_profiles_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job profiles summed per owner, to see who uses the compute cluster and to charge
    for it."""
    return shares.profiles_by_owner(_jobs(spark, data_dir), read_table(spark, data_dir, "job_events"))


def machine_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most records, CPU and memory active at any one moment per machine, for capacity
    planning."""
    return capacity.machine_peak_load(_trace(spark, data_dir))


def lost_work_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU time per recurring program, and the part spent on attempts that failed, were
    evicted or were killed."""
    return programs.lost_work_by_program(_trace(spark, data_dir), read_table(spark, data_dir, "job_events"))


def program_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run of a recurring program against the runs before it, to find programs whose
    usage has grown."""
    return programs.program_run_changes(_trace(spark, data_dir), read_table(spark, data_dir, "job_events"))


def load_at_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load of a job's machines in the five minutes before it failed, to tell overload from
    faults of the job itself."""
    return capacity.load_at_failures(_trace(spark, data_dir), read_table(spark, data_dir, "job_events"))


def duration_quantiles_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long runs of each program take in the first week, the second and both, answered from
    daily summaries written to a fresh folder instead of from the trace."""
    path = run_folder(spark, "run_durations")
    write_table(programs.run_duration_summaries(_trace(spark, data_dir), read_table(spark, data_dir, "job_events")), path)
    return programs.duration_quantiles(spark.read.parquet(path), [(0, 6), (7, 13), (0, 13)])


def returning_jobs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs of one day that are active on another day too, to see how much work carries over."""
    return quality.returning_jobs_by_day(_trace(spark, data_dir))


def job_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attempt to run a job with its wait, outcome and CPU time, to study queueing and
    restarts."""
    return attempts.job_attempts(_trace(spark, data_dir), read_table(spark, data_dir, "job_events"))


def recommend_memory_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory that the tasks of each program should reserve, against what they reserve
    today."""
    return programs.recommend_memory_reservations(_trace(spark, data_dir), read_table(spark, data_dir, "job_events"))


def find_slow_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much slower each machine runs its programs than others do, to find those to repair
    or drain."""
    return capacity.find_slow_machines(_trace(spark, data_dir), read_table(spark, data_dir, "job_events"))


def bill_usage_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU and memory hours per trace day and owner, billed in a fresh ledger: once after a week,
    then for all that was loaded, with corrections of the first bills."""
    trace, events = _trace(spark, data_dir), read_table(spark, data_dir, "job_events")
    ledger = UsageLedger(spark, run_folder(spark, "usage_bills"))
    loaded = ledger.all_loaded(trace)
    for until in (7 * DAY_MICROS, loaded if loaded is not None else 7 * DAY_MICROS):
        ledger.bill(trace, events, until)
    return ledger.totals()


def forecast_job_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual total CPU usage of a quarter of the jobs, from their first five
    minutes, to place large jobs early."""
    return forecast.forecast_job_cpu(materialize(forecast.early_usage(_trace(spark, data_dir)), "early_usage"))


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well 6 to 30 clusters explain the jobs' scaled usage, to choose their number."""
    return sweep.cluster_count_sweep(_jobs(spark, data_dir))


# --- text layouts -----------------------------------------------------------


def _written_text(spark: SparkSession, write: Callable[[DataFrame, str, str], None], df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as text to a fresh run folder and return the lines read back."""
    path = run_folder(spark, name)
    write(df, path, "text")
    return spark.read.text(path)


def job_windows_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window rollup as text lines in the classic layout, for tools that read that format."""
    return _written_text(spark, outputs.write_job_windows, profile_trace(_trace(spark, data_dir)).windows, "job_windows_text")


def job_profiles_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job profiles as text lines in the classic layout."""
    return _written_text(spark, outputs.write_jobs, _jobs(spark, data_dir), "job_profiles_text")


def class_counts_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts as text lines in the classic layout."""
    counts = profile_trace(_trace(spark, data_dir)).class_counts
    return _written_text(spark, outputs.write_class_counts, counts, "class_counts_text")


def class_centroids_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class centroids as text lines, one per non-empty cluster, in the classic layout."""
    centroids = cluster(_jobs(spark, data_dir)).class_centroids
    return _written_text(spark, outputs.write_class_centroids, centroids, "class_centroids_text")


# --- saved centroids --------------------------------------------------------


def saved_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved centroid lines of earlier runs as typed vectors; a malformed line fails the
    query."""
    return _vectors(spark, data_dir)


def assign_to_saved_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest centroid of the latest saved run per current job, to score today's jobs
    against a past model."""
    return saved.assign_to_saved_centroids(_jobs(spark, data_dir), _vectors(spark, data_dir))


def centroid_drift_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement of each saved (cluster, class) centroid between consecutive runs, to see
    the workload change."""
    return saved.centroid_drift_between_runs(_vectors(spark, data_dir))


def centroid_drift_from_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each current (cluster, class) centroid lies from the same pair in
    the latest saved run, to see whether today's workload still fits the saved
    model."""
    centroids = cluster(_jobs(spark, data_dir)).class_centroids
    return saved.centroid_drift_from_saved(centroids, _vectors(spark, data_dir))


# --- raw CSV lines ------------------------------------------------------------


def parse_usage_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the ``.csv`` export lines; a malformed line fails the query."""
    return line_records(_lines(spark, data_dir))


def line_job_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window rollup of the CSV lines keyed by job id text."""
    return profile(line_records(_lines(spark, data_dir)).drop("file_name", "line_no")).windows


def line_job_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job profiles of the CSV lines keyed by job id text."""
    return _profile_columns(profile(line_records(_lines(spark, data_dir)).drop("file_name", "line_no")).jobs)


def line_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per class of the CSV lines."""
    return profile(line_records(_lines(spark, data_dir)).drop("file_name", "line_no")).class_counts


def validate_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported line that fails validation, with the reason, as written
    to a fresh quarantine folder."""
    return quarantine.quarantine_lines(spark, _lines(spark, data_dir), run_folder(spark, "quarantine"))


def lenient_line_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job profiles of every exported file, skipping (and quarantining) lines
    that fail validation."""
    jobs = quarantine.lenient_line_profiles(spark, _lines(spark, data_dir), run_folder(spark, "quarantine"))
    return _profile_columns(jobs)


def combined_job_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job profiles over typed records and CSV lines together, keyed by job id text."""
    records = combined_records(_trace(spark, data_dir), _lines(spark, data_dir))
    return _profile_columns(profile(records).jobs)


def load_usage_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the ``.csv`` export files, loaded once each into a fresh table split by trace
    day; rejected lines are set aside beside it."""
    return UsageTable(spark, run_folder(spark, "usage_export")).load(csv_lines(_lines(spark, data_dir)))


# --- whole runs -------------------------------------------------------------


def profile_usage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole text job over the exported ``.csv`` lines: writes five text
    outputs to a fresh run folder and returns the class centroids."""
    centroids = batch.profile_usage_lines(spark, csv_lines(_lines(spark, data_dir)), run_folder(spark, "profile_usage_files"))
    return _centroid_columns(centroids)


def profile_usage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job over the typed trace: writes Parquet tables to a fresh
    run folder and returns job profiles with their cluster id."""
    return batch.profile_usage_table(spark, _trace(spark, data_dir), run_folder(spark, "profile_usage_table"))


def incremental_job_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job profiles maintained day by day of load time, in a fresh state folder."""
    return _profile_columns(
        incremental.incremental_job_profiles(spark, _trace(spark, data_dir), run_folder(spark, "incremental_job_profiles"))
    )


def resume_line_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job profiles of the ``.csv`` files merged one file at a time."""
    return _profile_columns(
        incremental.resume_line_profiles(spark, _lines(spark, data_dir), run_folder(spark, "resume_line_profiles"))
    )
