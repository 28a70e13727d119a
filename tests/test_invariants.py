"""Laws the results obey whatever the data."""

import pytest
from pyspark.sql import functions as F

from habitscope.plans import insights, operational, strategic
from habitscope.sources.tables import Tables, load_tables

from .compare import assert_same_rows


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, str(data_dir / "sf0.01"))


def test_shares_sum_to_100(t):
    total = strategic.platform_preference_share(t).agg(F.sum("percent")).first()[0]
    assert abs(total - 100.0) < 1e-9


def test_histogram_counts_sum_to_complete_pairs(t):
    pairs = strategic.stress_vs_screen_time(t).where(
        F.col("screen_time_before_sleep").isNotNull() & ~F.isnan("screen_time_before_sleep")
        & F.col("stress_level").isNotNull() & ~F.isnan("stress_level")).count()
    assert strategic.screen_stress_histogram2d(t).agg(F.sum("count")).first()[0] == pairs


def test_dense_grid_is_jobs_times_days(t):
    matrix = strategic.job_burnout_stress_matrix(t)
    jobs, days = matrix.select("job_type").distinct().count(), matrix.select("burnout_days").distinct().count()
    assert strategic.burnout_stress_dense_matrix(t).count() == jobs * days


def test_offline_pairs_have_two_names_for_one_bag(t):
    assert_same_rows(operational.offline_vs_sleep(t).collect(), operational.offline_hours_vs_sleep(t).collect(),
                     ordered=False)


def test_preference_counts_sum_to_rows(t):
    rows = t.digital_behavior.count()
    assert strategic.platform_preference(t).agg(F.sum("count")).first()[0] == rows
    assert insights.platform_preference_normalized(t).agg(F.sum("rows")).first()[0] == rows


def test_repartitioning_the_input_changes_nothing(spark, t):
    shuffled = Tables.of(spark, {name: t[name].repartition(7, F.rand(11)) for name in
                                 ("respondents", "digital_behavior", "productivity", "health_habits")})
    assert_same_rows(strategic.platform_kpis(shuffled).collect(), strategic.platform_kpis(t).collect(), ordered=True)


def test_every_analysis_runs_on_empty_tables(spark):
    import inspect

    from habitscope.plans import display, profiles, quality, tactical, usage
    from habitscope.sources.schema import ALL_TABLES, SCHEMAS

    empty = Tables.of(spark, {n: spark.createDataFrame([], SCHEMAS[n]) for n in ALL_TABLES})
    one_row = {"strategic_metrics", "operational_metrics", "wellbeing_metrics", "tactical_metrics",
               "productivity_impact"}
    for module in (strategic, operational, tactical, insights, display, quality, usage, profiles):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ != module.__name__ or name.startswith("_") or params[:1] != ["t"] or len(
                    [p for p in inspect.signature(fn).parameters.values() if p.default is p.empty]) != 1:
                continue
            rows = fn(empty).collect()
            if name in one_row:
                assert len(rows) == 1 and all(v is None for v in rows[0]), name
