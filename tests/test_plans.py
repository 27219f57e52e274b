"""Physical plans: built-in expressions only, pruned scans, no needless shuffles."""

from __future__ import annotations

import pytest

from loadprism.plans import entrypoints as q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize(
    "name",
    ["job_profiles", "class_counts", "cluster_assignments", "class_centroids", "job_span_report", "line_job_profiles", "job_windows_text"],
)
def test_no_python_evaluation(spark, data_root, name):
    df = getattr(q, name)(spark, f"{data_root}/sf0.001")
    text = formatted(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = q.class_counts(spark, f"{data_root}/sf0.001")
    text = formatted(df)
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema
    assert all("source_file" not in line and "cpi" not in line for line in read_schema)
    # The class needs only counts, so not even the metrics are read.
    assert all("cpu_mean" not in line for line in read_schema)


def test_assignment_adds_no_shuffle_of_jobs(spark, data_root):
    sf = f"{data_root}/sf0.001"
    jobs_plan = plan_text(q.job_profiles(spark, sf))
    assigned_plan = plan_text(q.cluster_assignments(spark, sf))
    # The main plan shuffles only for the two rollups; the seeds come in
    # through a subquery over k rows (its plan lines start with ':').
    main = [line for line in assigned_plan.splitlines() if not line.lstrip().startswith(":")]
    assert sum("Exchange hashpartitioning" in line for line in main) == 2
    assert jobs_plan.count("Exchange hashpartitioning") == 2
    assert "CartesianProduct" not in assigned_plan and "BroadcastNestedLoopJoin" not in assigned_plan


def test_seed_sampling_is_top_k_not_a_global_sort(spark, data_root):
    text = plan_text(q.seed_jobs(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text.lower()


def test_interval_union_is_spread_over_job_and_hour(spark, data_root):
    text = plan_text(q.job_span_report(spark, f"{data_root}/sf0.001"))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("bucket" in line for line in windows)
