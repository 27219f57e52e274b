"""The Spark reports equal their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import os

import pytest

from loadprism.plans import entrypoints as q
from loadprism.plans.sql import available, reference_sql
from tests.compare import assert_rows_match, duckdb_rows

REPORTS = {
    "usage_records": q.usage_records,
    "job_windows": q.job_windows,
    "job_profiles": q.job_profiles,
    "class_counts": q.class_counts,
    "seed_jobs": q.seed_jobs,
    "centroid_distances": q.centroid_distances,
    "cluster_assignments": q.cluster_assignments,
    "class_centroids": q.class_centroids,
    "cluster_sizes": q.cluster_sizes,
    "cluster_statistics": q.cluster_statistics,
    "nearest_seed_margin": q.nearest_seed_margin,
    "missing_metric_counts": q.missing_metric_counts,
    "duplicate_usage_records": q.duplicate_usage_records,
    "deduplicated_job_profiles": q.deduplicated_job_profiles,
    "invalid_durations": q.invalid_durations,
    "job_span_report": q.job_span_report,
    "late_usage_records": q.late_usage_records,
    "rollup_totals_check": q.rollup_totals_check,
    "top_jobs_by_records": q.top_jobs_by_records,
    "cluster_load_by_window": q.cluster_load_by_window,
    "job_attempts": q.job_attempts,
    "bill_usage_by_owner": q.bill_usage_by_owner,
    "recommend_memory_reservations": q.recommend_memory_reservations,
    "find_slow_machines": q.find_slow_machines,
    "usage_in_seconds": q.usage_in_seconds,
    "parse_usage_lines": q.parse_usage_lines_report,
    "line_job_windows": q.line_job_windows,
    "line_job_profiles": q.line_job_profiles,
    "line_class_counts": q.line_class_counts,
    "validate_usage_lines": q.validate_usage_lines,
    "lenient_line_profiles": q.lenient_line_profiles,
    "combined_job_profiles": q.combined_job_profiles,
    "line_class_centroids": q.profile_usage_files,
    "centroid_drift_from_saved": q.centroid_drift_from_saved,
    "job_clusters": q.profile_usage_table,
}


def _plain(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def test_every_sql_file_has_a_report():
    assert set(available()) <= set(REPORTS)


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, name, scale):
    if name not in available():
        pytest.skip("no reference SQL")
    data_dir = f"{data_root}/{scale}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    df = REPORTS[name](spark, data_dir)
    cols, expected = duckdb_rows(data_dir, reference_sql(name))
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(_plain(v) for v in r) for r in df.collect()]
    expected = [tuple(_plain(v) for v in r) for r in expected]
    assert_rows_match(actual, expected)
