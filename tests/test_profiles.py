"""Merging submissions into current tables: order, batch split and replays do not matter."""

from pyspark.sql import functions as F

from habitscope.plans.profiles import compact, current_rows, latest_rows, merge_rows, merge_tables, respondent_wide_profile
from habitscope.sources import sinks
from habitscope.sources.tables import load_tables

from .compare import assert_same_rows


def test_merge_is_order_and_split_independent(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "odd"))
    rows = t.respondents
    early, late = rows.where(F.col("submitted_at") < "2025-07-01"), rows.where(F.col("submitted_at") >= "2025-07-01")
    whole = latest_rows(rows).collect()
    orders = {"forward": (early, late), "backward": (late, early), "replayed": (early, late, rows, early)}
    for order, batches in orders.items():
        for batch in batches:
            merge_rows(batch, f"{scratch}/{order}", "respondents")
        assert_same_rows(current_rows(spark, f"{scratch}/{order}", "respondents").collect(), whole, ordered=False)
    assert len(whole) == rows.select("user_id").distinct().count()


def test_merge_tables_merges_every_section_idempotently(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    first = merge_tables(t, scratch)
    again = merge_tables(t, scratch)
    assert set(first) == {"respondents", "digital_behavior", "productivity", "health_habits", "work_routine",
                          "digital_wellbeing"}
    assert again == first
    for name, root in first.items():
        assert len(sinks.open_versions(spark, root)) == 2
        assert sinks.read_latest(spark, root).count() == 0  # the second merge brought nothing new
        assert_same_rows(current_rows(spark, root, name).collect(), latest_rows(t[name]).collect(), ordered=False)


def test_compacting_keeps_the_rows_and_merges_that_run_meanwhile(spark, data_dir, scratch, monkeypatch):
    rows = load_tables(spark, str(data_dir / "sf0.001")).respondents
    early, late = rows.where(F.col("submitted_at") < "2025-07-01"), rows.where(F.col("submitted_at") >= "2025-07-01")
    merge_rows(early, scratch, "respondents")
    merge_rows(early, scratch, "respondents")
    replace = sinks.replace

    def merged_meanwhile(*args):
        merge_rows(late, scratch, "respondents")
        replace(*args)

    with monkeypatch.context() as busy:
        busy.setattr(sinks, "replace", merged_meanwhile)
        compact(spark, scratch, "respondents")
    assert len(sinks.open_versions(spark, scratch)) == 2
    assert_same_rows(current_rows(spark, scratch, "respondents").collect(), latest_rows(rows).collect(), ordered=False)
    compact(spark, scratch, "respondents")
    assert len(sinks.open_versions(spark, scratch)) == 1
    assert_same_rows(current_rows(spark, scratch, "respondents").collect(), latest_rows(rows).collect(), ordered=False)


def test_wide_profile_includes_orphans(spark):
    from .fixtures import edge_tables
    t = edge_tables(spark)
    profile = {r["user_id"]: r for r in respondent_wide_profile(t).collect()}
    assert set(profile) == {1, 2, 3, 4, 5}
    assert profile[5]["has_profile"] is False and profile[5]["age"] is None
    assert profile[5]["daily_social_media_time"] == 4.0
    assert profile[1]["work_stress_level"] == 3.0 and profile[1]["stress_level"] == 2.0
