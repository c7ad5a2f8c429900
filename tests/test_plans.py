"""Physical plans keep the work JVM-side, pruned and skew-tolerant."""

import os

import pytest

from civicflow.plans import jobs

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "prepare_records", "build_clean_table", "agency_performance", "borough_metrics",
    "channel_trends", "daily_volume_vs_weather", "quality_report", "row_reconciliation",
    "placeholder_profile", "status_mismatch_report", "stale_open_tickets", "paged_range_scan",
])
def test_no_python_evaluation(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(op in plan for op in PYTHON_EVAL), plan


def test_dedup_cuts_each_id_to_one_row_before_the_shuffle(spark, data_root):
    df = jobs.build_clean_table(spark, os.path.join(data_root, "sf0.001"))
    lines = plan_text(df).splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(complaint_id" in line]
    assert partial and exchange and exchange[0] < partial[0]


def test_scan_reads_only_the_needed_columns(spark, data_root):
    df = jobs.channel_trends(spark, os.path.join(data_root, "sf0.001"))
    scan = next(line for line in plan_text(df).splitlines() if "FileScan parquet" in line)
    assert "resolution_description" not in scan and "location" not in scan.split("ReadSchema")[-1]
