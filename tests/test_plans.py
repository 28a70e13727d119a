"""Physical-plan properties: work stays in the JVM, scans read only what they need."""

import re

import pytest

from habitscope import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["platform_kpis", "tactical_metrics", "pair_correlations", "user_usage_rollup",
                                  "respondent_wide_profile", "notification_burnout_box_summary"])
def test_no_python_udf(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name, scans", [("strategic_metrics", 3), ("operational_metrics", 3)])
def test_one_scan_per_table_in_kpi_records(spark, data_dir, name, scans):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert len(re.findall(r"FileScan parquet", plan)) == scans


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.platform_usage_time(spark, str(data_dir / "sf0.001")))
    usage_scan = [line for line in plan.split("\n") if "social_platform_usage" in line][0]
    assert "ReadSchema: struct<platform_id:int,estimated_time_spent:double>" in usage_scan


def test_pair_statistics_shuffle_once_before_the_total(spark, data_dir):
    plan = _plan(jobs.pair_correlations(spark, str(data_dir / "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
