"""Batch reports and dashboard snapshots: written files equal the analyses, reruns stay whole."""

import json

from habitscope.plans import reports, strategic, tactical
from habitscope.sources import sinks
from habitscope.sources.tables import load_tables

from .compare import assert_same_rows


def test_strategic_report_writes_every_dataset_in_order(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    out = f"{scratch}/strategic"
    counts = dict(reports.strategic_report(t, out).collect())
    assert set(counts) == set(reports.STRATEGIC)
    first = sinks.latest_version(spark, out)
    again = dict(reports.strategic_report(t, out).collect())
    assert again == counts
    latest = sinks.latest_version(spark, out)
    assert latest > first
    written = [json.loads(r[0]) for r in spark.read.text(f"{latest}/platform_kpis").collect()]
    expected = strategic.platform_kpis(t).collect()
    assert len(written) == counts["platform_kpis"] == len(expected)
    assert all(set(w) == {"platform", "avg_usage", "avg_productivity", "avg_stress"} for w in written)
    assert_same_rows([tuple(w.values()) for w in written], [tuple(r) for r in expected], ordered=False)


def test_tactical_report_writes_nested_document(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    out = f"{scratch}/tactical"
    counts = dict(reports.tactical_report(t, out).collect())
    assert counts["wellbeing_app_impact"] == 2
    latest = sinks.latest_version(spark, out)
    doc = json.loads(spark.read.text(f"{latest}/wellbeing_app_impact_document").first()[0])
    rows = {r["cohort"]: r for r in tactical.wellbeing_app_impact(t).collect()}
    assert set(doc) == {"app_users", "non_users"}
    assert doc["app_users"]["productivity"] == rows["app_users"]["productivity"]


def test_snapshot_publishes_complete_versions(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    root = f"{scratch}/snapshots"
    first = {r["endpoint"]: r["rows"] for r in reports.dashboard_snapshot(t, root).collect()}
    assert len(first) == 25
    assert first["strategic_metrics"] == 1 and first["wellbeing_app_impact"] == 2
    v1 = sinks.latest_version(spark, root)
    reports.dashboard_snapshot(t, root)
    v2 = sinks.latest_version(spark, root)
    assert v2 > v1
    kpi = json.loads(spark.read.text(f"{v2}/strategic_metrics").first()[0])
    assert set(kpi) == {"avg_social_media_time", "avg_productivity", "avg_stress", "avg_satisfaction"}


def test_snapshot_grouped_endpoints_are_one_ordered_array(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    root = f"{scratch}/snapshots"
    counts = {r["endpoint"]: r["rows"] for r in reports.dashboard_snapshot(t, root).collect()}
    latest = sinks.latest_version(spark, root)
    lines = [r[0] for r in spark.read.text(f"{latest}/platform_kpis").collect()]
    assert len(lines) == 1
    served = json.loads(lines[0])
    expected = strategic.platform_kpis(t).collect()
    assert len(served) == counts["platform_kpis"] == len(expected)
    assert_same_rows([tuple(r.values()) for r in served], [tuple(r) for r in expected], ordered=True)
    pairs = spark.read.text(f"{latest}/stress_vs_screen_time").count()
    assert pairs == counts["stress_vs_screen_time"]


def test_report_by_name_and_failures_surface(spark, data_dir, scratch):
    import pytest

    t = load_tables(spark, str(data_dir / "sf0.001"))
    counts = dict(reports.report(t, "operational", f"{scratch}/ops").collect())
    assert set(counts) == set(reports.OPERATIONAL)
    latest = sinks.latest_version(spark, f"{scratch}/ops")
    outliers = spark.read.text(f"{latest}/notification_burnout_box_outliers").count()
    assert outliers == sum(r["outlier_count"] for r in
                           spark.read.json(f"{latest}/notification_burnout_box_summary").collect())
    with pytest.raises(ValueError, match="unknown report"):
        reports.report(t, "weekly", f"{scratch}/x")

    def boom():
        raise RuntimeError("write failed")

    with pytest.raises(RuntimeError, match="write failed"):
        reports.run_concurrently([lambda: 1, boom, lambda: 3])
