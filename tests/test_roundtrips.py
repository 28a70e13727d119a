"""Queries without SQL: exact round trips and brute-force equivalents."""

import json

from habitscope import jobs
from habitscope.plans import display, strategic, tactical
from habitscope.sources.tables import load_tables

from .compare import assert_same_rows


def test_json_records_parse_back_to_the_rows(spark, data_dir):
    path = str(data_dir / "sf0.01")
    records = [json.loads(r["record"]) for r in jobs.write_json_records(spark, path).collect()]
    rows = strategic.platform_kpis(load_tables(spark, path)).collect()
    assert all(list(rec) == ["platform", "avg_usage", "avg_productivity", "avg_stress"] for rec in records)
    assert_same_rows([tuple(rec.values()) for rec in records], [tuple(r) for r in rows], ordered=True)


def test_nested_document_matches_cohort_rows(spark, data_dir):
    path = str(data_dir / "sf0.01")
    (row,) = jobs.nested_cohort_document(spark, path).collect()
    doc = json.loads(row["document"])
    cohorts = {r["cohort"]: r for r in tactical.wellbeing_app_impact(load_tables(spark, path)).collect()}
    assert set(doc) == set(cohorts) == {"app_users", "non_users"}
    for name, values in doc.items():
        assert set(values) == {"productivity", "stress", "focus"}
        assert_same_rows([tuple(values[k] for k in ("productivity", "stress", "focus"))],
                         [tuple(cohorts[name][k] for k in ("productivity", "stress", "focus"))], ordered=True)


def test_wide_matrix_is_the_dense_grid_pivoted(spark, data_dir):
    t = load_tables(spark, str(data_dir / "sf0.01"))
    wide = display.burnout_stress_matrix_wide(t).collect()
    dense = strategic.burnout_stress_dense_matrix(t).collect()
    cells = {(r["job_type"], r["day_label"]): r["avg_stress"] for r in dense}
    unpivoted = {(w["job_type"], c): w[c] for w in wide for c in w.asDict() if c != "job_type"}
    assert unpivoted.keys() == cells.keys()
    assert_same_rows(sorted(unpivoted.items(), key=str), sorted(cells.items(), key=str), ordered=True)
