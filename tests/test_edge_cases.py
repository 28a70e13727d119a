"""Hand-worked results on the five-respondent fixture, one test per rule that is easy to get wrong."""

import math

import pytest
from pyspark.sql import functions as F

from habitscope.plans import display, insights, operational, strategic, tactical, usage

from .fixtures import edge_tables


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_productivity_by_age_orders_null_first(t):
    assert rows(strategic.productivity_by_age(t)) == [(None, 7.0), (24, 8.0), (25, 6.0), (54, 7.0)]


def test_age_bands_send_null_to_oldest_band_and_order_it_first(t):
    assert rows(tactical.age_vs_productivity(t)) == [("55+", 7.0), ("18-24", 8.0), ("25-34", 6.0), ("45-54", 7.0)]


def test_notification_bands_treat_null_as_very_high(t):
    got = rows(operational.notification_types(t))
    assert got == [("Very High", 2, 5.5), ("High", 1, 5.0), ("Low", 1, 8.0), ("Medium", 1, None)]


def test_binned_mean_counts_nulls_as_zero_and_rounds_halves_up(t):
    assert rows(operational.offline_hours_binned_productivity(t)) == [(0, 5.0), (3, 4.0), (7, 5.5)]


def test_focus_cohort_pair_is_ordered_and_complete(t):
    assert rows(operational.focus_app_cohort_pair(t)) == [("Uses Focus Apps", 7.0), ("No Focus Apps", 5.0)]


def test_focus_cohort_pair_fills_missing_group_with_zero(spark):
    df = spark.createDataFrame([(0, 4.0), (2, 9.0)], "uses_focus_apps int, avg_perceived_productivity double")
    from habitscope.operators.shaping import cohort_pair
    assert rows(cohort_pair(df, "uses_focus_apps", "avg_perceived_productivity")) == [
        ("Uses Focus Apps", 0.0), ("No Focus Apps", 4.0)]


def test_wellbeing_metrics(t):
    (work_life, sleep, focus, stress), = rows(operational.wellbeing_metrics(t))
    assert (work_life, sleep, focus, stress) == (9.0, 7.5, 5.5, 5.0)
    assert rows(operational.wellbeing_score_profile(t)) == [
        (1, "Work-Life Balance", 9.0), (2, "Sleep Quality", 7.5), (3, "Focus Time", 5.5),
        (4, "Stress Management", 5.0)]


def test_wellbeing_app_impact_keeps_null_means_and_zero_fills_absent_cohort(spark, t):
    assert rows(tactical.wellbeing_app_impact(t)) == [("app_users", 6.0, 3.0, 5.0), ("non_users", 4.0, 5.0, None)]
    from habitscope.sources.tables import Tables
    no_app = Tables.of(spark, {**t.frames, "digital_wellbeing": t.digital_wellbeing.where("uses_wellbeing_apps IS NULL")})
    # With no flag-0 rows, the NULL-flag group stands for non-users; the app cohort is absent.
    got = rows(tactical.wellbeing_app_impact(no_app))
    assert got[0] == ("app_users", 0.0, 0.0, 0.0)
    assert got[1][0] == "non_users" and got[1][1] is None


def test_wellbeing_app_impact_needs_optional_columns(spark, t):
    from habitscope.sources.tables import SchemaError, Tables
    lacking = Tables.of(spark, {**t.frames, "productivity": t.productivity.drop("focus_score")})
    with pytest.raises(SchemaError, match="focus_score"):
        tactical.wellbeing_app_impact(lacking)


def test_tactical_metrics_break_ties_by_smallest_key(t):
    (breaks, age, job, impact), = rows(tactical.tactical_metrics(t))
    assert breaks == 3.0 and age == 24 and job == "A"
    assert math.isclose(impact, (4.5 - 8.0) / 6.0 * 100)


def test_dense_matrix_fills_absent_cells_but_keeps_null_means(t):
    got = {(r[0], r[1]): r[2] for r in strategic.burnout_stress_dense_matrix(t).collect()}
    assert len(got) == 6
    assert got[("A", 3)] is None
    assert got[("A", 6)] == 0.0 and got[("B", 0)] == 0.0
    assert got[("A", 0)] == 2.0 and got[("B", 3)] == 6.0 and got[("B", 6)] == 8.0


def test_box_summary_and_outliers_on_hand_values(spark):
    from habitscope.operators.stats import box_outliers, box_summary
    df = spark.createDataFrame([("g", v) for v in (1, 2, 3, 4, 100)] + [("h", 5), ("h", 5)], "band string, v int")
    summary = box_summary(df, "band", "v")
    got = {r["band"]: tuple(r)[1:] for r in summary.collect()}
    assert got["g"] == (5, 22.0, 2.0, 3.0, 4.0, 1.0, 4.0, 1)
    assert got["h"] == (2, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 0)
    outliers = rows(box_outliers(df, summary, "band", "v"))
    assert outliers == [("g", 100)]


def test_box_outliers_equal_outlier_counts(t):
    summary = {r["band"]: r["outlier_count"] for r in operational.notification_burnout_box_summary(t).collect()}
    outliers = operational.notification_burnout_box_outliers(t).groupBy("band").count().collect()
    assert all(summary[r["band"]] == r["count"] for r in outliers)
    low = [r for r in operational.notification_burnout_box_summary(t).collect() if r["band"] == "Low (0-50)"][0]
    assert (low["count"], low["mean"], low["q1"], low["median"], low["q3"]) == (2, 1.5, 0.75, 1.5, 2.25)


def test_only_possible_outliers_are_joined(t):
    rows = [("a", 2.0, 4.0), ("b", 1.0, 5.0)]  # fences at -1 and 7, and at -5 and 11
    summary = t.spark.createDataFrame(rows, "band string, q1 double, q3 double")
    work = t.spark.createDataFrame([(1, -6), (2, -2), (3, -1), (4, 7), (5, 8), (6, None)], "user_id long, days_feeling_burnout_per_month int")
    assert sorted(r["user_id"] for r in operational._outside_some_fence(work, summary).collect()) == [1, 2, 5]


def test_platform_usage_pools_names_and_drops_unknown_ids(t):
    got = rows(tactical.platform_usage_time(t))
    assert got[0] == ("Pictora", 9999.0)
    assert got[1][0] == "Chirpline" and math.isclose(got[1][1], 50.0 / 3)


def test_platform_preference_normalized_merges_case_and_spaces(t):
    got = {r[0]: (r[1], r[2]) for r in insights.platform_preference_normalized(t).collect()}
    assert got == {"chirpline": (3, 3), "pictora": (1, 1), None: (1, 1)}


def test_kpi_cards_round_for_display(t):
    cards = dict(rows(display.kpi_cards(t)))
    assert cards["total_users"] == 4.0
    assert cards["focus_app_usage_rate"] == 40.0
    assert cards["avg_social_media_time"] == 2.4


def test_usage_log_rules(t):
    assert [r["usage_id"] for r in usage.late_usage_rows(t).collect()] == [12]
    rollup = {r["user_id"]: (r["sessions"], r["platforms_used"], r["total_minutes"])
              for r in usage.user_usage_rollup(t).collect()}
    assert rollup == {1: (2, 2, 40.0), 2: (2, 2, 10004.0)}


def test_scatter_pairs_against_direct_formulas(t):
    got = {(r["pair"], r["y_column"]): r for r in insights.pair_correlations(t).collect()}
    # age vs actual over respondents x productivity: ages 24, 25, 54 with 8, 6, 7 (NULL age dropped).
    r = got[("age_productivity_scatter", "actual_productivity_score")]
    xs, ys = [24.0, 25.0, 54.0], [8.0, 6.0, 7.0]
    mx, my = sum(xs) / 3, sum(ys) / 3
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    expected = sxy / math.sqrt(sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
    assert r["n"] == 3 and math.isclose(r["correlation"], expected)


def test_histogram_drops_nan_and_null(t):
    counts = strategic.screen_stress_histogram2d(t).agg(F.sum("count")).first()[0]
    # screen time NaN (user 3) and stress NULL (user 2) drop out: users 1, 4, 5 remain.
    assert counts == 3


def test_dense_matrix_takes_axes_of_any_size(spark):
    from habitscope.operators.shaping import dense_matrix
    df = spark.range(12_000).selectExpr("'a' AS r", "id AS c", "1.0D AS v")
    assert dense_matrix(df, "r", "c", "v").count() == 12_000
    wide = dense_matrix(df.where("c < 1500"), "r", "c", "v", wide=True)
    assert len(wide.columns) == 1501


def test_tactical_defaults_fill_only_undefined_figures(spark, t):
    from habitscope.sources.tables import Tables
    empty = Tables.of(spark, {**t.frames, "productivity": t.productivity.where("user_id < 0")})
    (row,) = tactical.tactical_metrics(empty, defaults={"most_productive_job": "Developer",
                                                        "productivity_impact": -15.5}).collect()
    assert row["most_productive_job"] == "Developer" and row["productivity_impact"] == -15.5
    assert row["most_productive_age"] is None and row["avg_breaks"] == 3.0


def test_wellbeing_app_impact_with_other_columns(t):
    got = rows(tactical.wellbeing_app_impact(t, productivity_column="actual_productivity_score",
                                             focus_column="perceived_productivity_score"))
    assert got[0] == ("app_users", 8.0, 3.0, 8.0)


def test_statistics_list_every_measure_even_for_empty_tables(spark):
    from habitscope.sources.schema import ALL_TABLES, SCHEMAS
    from habitscope.sources.tables import Tables
    empty = Tables.of(spark, {n: spark.createDataFrame([], SCHEMAS[n]) for n in ALL_TABLES})
    got = insights.measure_descriptive_stats(empty).collect()
    assert len(got) == 18
    assert all(r["count"] == 0 and r["mean"] is None and r["median"] is None for r in got)
