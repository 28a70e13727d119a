"""Entry points that run one analysis over the tables stored at a path.

Each function takes a ``SparkSession`` and the folder holding the eight tables (one
``<name>.parquet`` each) and returns the analysis result as a lazy DataFrame. Jobs that write
output (reports, merges, loads, streams) write under ``output`` or, when it is not given, under a
folder of the session's checkpoint directory (see ``habitscope.session.work_dir``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from habitscope.plans import display, habits, insights, operational, profiles, quality, releases, reports, sessions, strategic, tactical, trends, usage
from habitscope.session import work_dir
from habitscope.sources import sinks
from habitscope.sources.tables import Tables, load_report, load_tables
from habitscope.streaming import jobs as streams


def _over_tables(analysis: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that runs an analysis over the tables stored at a path."""
    def job(spark: SparkSession, path: str) -> DataFrame:
        return analysis(load_tables(spark, path))

    job.__name__, job.__doc__ = analysis.__name__, analysis.__doc__
    return job


# Loading

def load_survey_tables(spark: SparkSession, path: str) -> DataFrame:
    return load_report(load_tables(spark, path))


# Strategic dashboard
strategic_metrics = _over_tables(strategic.strategic_metrics)
productivity_by_age = _over_tables(strategic.productivity_by_age)
platform_kpis = _over_tables(strategic.platform_kpis)
job_burnout_stress_matrix = _over_tables(strategic.job_burnout_stress_matrix)
social_time_vs_productivity = _over_tables(strategic.social_time_vs_productivity)
stress_vs_screen_time = _over_tables(strategic.stress_vs_screen_time)
platform_preference = _over_tables(strategic.platform_preference)
job_satisfaction_by_platform = _over_tables(strategic.job_satisfaction_by_platform)
burnout_stress_dense_matrix = _over_tables(strategic.burnout_stress_dense_matrix)
screen_stress_histogram2d = _over_tables(strategic.screen_stress_histogram2d)
platform_preference_share = _over_tables(strategic.platform_preference_share)


# Operational dashboard
operational_metrics = _over_tables(operational.operational_metrics)
notification_types = _over_tables(operational.notification_types)
wellbeing_metrics = _over_tables(operational.wellbeing_metrics)
offline_vs_sleep = _over_tables(operational.offline_vs_sleep)
focus_app_vs_productivity = _over_tables(operational.focus_app_vs_productivity)
notifications_vs_burnout = _over_tables(operational.notifications_vs_burnout)
offline_hours_vs_sleep = _over_tables(operational.offline_hours_vs_sleep)
weekly_offline_vs_productivity = _over_tables(operational.weekly_offline_vs_productivity)
offline_hours_binned_productivity = _over_tables(operational.offline_hours_binned_productivity)
focus_app_cohort_pair = _over_tables(operational.focus_app_cohort_pair)
notification_burnout_box_summary = _over_tables(operational.notification_burnout_box_summary)
notification_burnout_box_outliers = _over_tables(operational.notification_burnout_box_outliers)
notification_burnout_box_approx = _over_tables(operational.notification_burnout_box_approx)
wellbeing_score_profile = _over_tables(operational.wellbeing_score_profile)


# Tactical dashboard
tactical_metrics = _over_tables(tactical.tactical_metrics)
breaks_vs_stress = _over_tables(tactical.breaks_vs_stress)
age_vs_productivity = _over_tables(tactical.age_vs_productivity)
age_productivity_scatter = _over_tables(tactical.age_productivity_scatter)
social_media_by_job_type = _over_tables(tactical.social_media_by_job_type)
gender_job_productivity = _over_tables(tactical.gender_job_productivity)
sleep_productivity = _over_tables(tactical.sleep_productivity)
platform_usage_time = _over_tables(tactical.platform_usage_time)
wellbeing_app_impact = _over_tables(tactical.wellbeing_app_impact)


# Cohort profiles, statistics and scatter summaries
focus_app_cohort_profile = _over_tables(insights.focus_app_cohort_profile)
age_band_job_matrix = _over_tables(insights.age_band_job_matrix)
notification_band_stress = _over_tables(insights.notification_band_stress)
social_time_cohort_profile = _over_tables(insights.social_time_cohort_profile)
offline_sleep_histogram2d = _over_tables(insights.offline_sleep_histogram2d)
actual_productivity_stats = _over_tables(insights.actual_productivity_stats)
actual_productivity_stats_by_job = _over_tables(insights.actual_productivity_stats_by_job)
measure_descriptive_stats = _over_tables(insights.measure_descriptive_stats)
pair_correlations = _over_tables(insights.pair_correlations)
scatter_trend_lines = _over_tables(insights.scatter_trend_lines)
platform_preference_normalized = _over_tables(insights.platform_preference_normalized)


# Display shapes
kpi_cards = _over_tables(display.kpi_cards)
platform_kpis_display = _over_tables(display.platform_kpis_display)
burnout_stress_matrix_wide = _over_tables(display.burnout_stress_matrix_wide)
platform_usage_chart_series = _over_tables(display.platform_usage_chart_series)


def write_json_records(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """The per-platform KPIs as JSON records, also written as JSON lines to ``output``."""
    result = strategic.platform_kpis(load_tables(spark, path))
    target = sinks.new_version(output or work_dir(spark, "write_json_records", path))
    sinks.write_records(result, target)
    sinks.mark(spark, target)
    return sinks.json_records(result)


def nested_cohort_document(spark: SparkSession, path: str) -> DataFrame:
    return sinks.to_document(tactical.wellbeing_app_impact(load_tables(spark, path)), key="cohort")


# Data quality
respondent_coverage_report = _over_tables(quality.respondent_coverage_report)
duplicate_submission_report = _over_tables(quality.duplicate_submission_report)


def survey_quality_audit(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Write the audit counts and, per table, the rows holding invalid values, as one committed
    version under ``output``; return the counts."""
    out = sinks.new_version(output or work_dir(spark, "survey_quality_audit", path))
    t = load_tables(spark, path).load_all()
    writes = [lambda n=n: quality.quarantine_rows(t, n).write.parquet(f"{out}/quarantine/{n}")
              for n in quality.VALID_RANGES]
    writes.append(lambda: quality.audit_counts(t).write.parquet(f"{out}/audit"))
    reports.run_concurrently(writes)
    sinks.mark(spark, out)
    return spark.read.parquet(f"{out}/audit")


respondent_count_approx = _over_tables(quality.respondent_count_approx)


# Platform usage log
platform_usage_distribution = _over_tables(usage.platform_usage_distribution)
platform_usage_percentiles_approx = _over_tables(usage.platform_usage_percentiles_approx)
platform_reach_approx = _over_tables(usage.platform_reach_approx)
top_platforms_by_minutes = _over_tables(usage.top_platforms_by_minutes)
user_usage_rollup = _over_tables(usage.user_usage_rollup)
platform_usage_by_job_type = _over_tables(usage.platform_usage_by_job_type)
late_usage_rows = _over_tables(usage.late_usage_rows)


# Batch reports and snapshots

def strategic_report(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    return reports.strategic_report(load_tables(spark, path), output or work_dir(spark, "strategic_report", path))


def operational_report(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    return reports.operational_report(load_tables(spark, path), output or work_dir(spark, "operational_report", path))


def tactical_report(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    return reports.tactical_report(load_tables(spark, path), output or work_dir(spark, "tactical_report", path))


def dashboard_snapshot(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    return reports.dashboard_snapshot(load_tables(spark, path), output or work_dir(spark, "dashboard_snapshot", path))


# Current respondent state

def respondent_latest_merge(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Merge all six respondent tables into their current tables; return current respondents."""
    merged = profiles.merge_tables(load_tables(spark, path), output or work_dir(spark, "respondent_latest_merge", path))
    return profiles.current_rows(spark, merged["respondents"], "respondents")


def respondent_wide_profile(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Write the wide profile table keyed by user_id and return it."""
    root = output or work_dir(spark, "respondent_wide_profile", path)
    return spark.read.parquet(sinks.publish(profiles.respondent_wide_profile(load_tables(spark, path)), root))


# Streaming and incremental jobs (each resumes from its checkpoint under ``work``)

def platform_usage_daily_stream(spark: SparkSession, path: str, work: str | None = None,
                                max_files: int = streams.FILES_PER_BATCH) -> DataFrame:
    return streams.platform_usage_daily_stream(spark, path, work or work_dir(spark, "platform_usage_daily_stream", path), max_files)


def live_platform_usage_stream(spark: SparkSession, path: str, work: str | None = None,
                               max_files: int = streams.FILES_PER_BATCH) -> DataFrame:
    return streams.live_platform_usage_stream(spark, path, work or work_dir(spark, "live_platform_usage_stream", path), max_files)


def live_operational_metrics_stream(spark: SparkSession, path: str, work: str | None = None,
                                    max_files: int = streams.FILES_PER_BATCH) -> DataFrame:
    return streams.live_operational_metrics_stream(spark, path, work or work_dir(spark, "live_operational_metrics_stream", path), max_files)


def streaming_respondent_upsert(spark: SparkSession, path: str, work: str | None = None,
                                max_files: int = streams.FILES_PER_BATCH) -> DataFrame:
    return streams.streaming_respondent_upsert(spark, path, work or work_dir(spark, "streaming_respondent_upsert", path), max_files)


def usage_log_incremental_load(spark: SparkSession, path: str, work: str | None = None,
                               max_files: int = streams.FILES_PER_BATCH) -> DataFrame:
    return streams.usage_log_incremental_load(spark, path, work or work_dir(spark, "usage_log_incremental_load", path), max_files)


# Further survey analyses
screen_time_sleep_profile = _over_tables(insights.screen_time_sleep_profile)
platform_usage_by_age_band = _over_tables(insights.platform_usage_by_age_band)
resubmission_drift = _over_tables(quality.resubmission_drift)
platform_usage_weekday_profile = _over_tables(usage.platform_usage_weekday_profile)
burnout_by_work_hours_band = _over_tables(insights.burnout_by_work_hours_band)
focus_app_adoption_by_job = _over_tables(insights.focus_app_adoption_by_job)
late_arrival_profile = _over_tables(usage.late_arrival_profile)


# Announced figures
kpi_monthly_trend = _over_tables(trends.kpi_monthly_trend)
key_findings_report = _over_tables(trends.key_findings_report)
stress_by_break_frequency = _over_tables(trends.stress_by_break_frequency)
gender_platform_preference = _over_tables(trends.gender_platform_preference)


# Logged sessions against the survey. Each job first loads what is new in the usage log.

def stated_vs_logged_usage(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    t = load_tables(spark, path)
    return sessions.stated_vs_logged_usage(t.digital_behavior, usage_log_incremental_load(spark, path, work), t.platforms)


def usage_week_before_survey(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    return sessions.usage_week_before_survey(load_tables(spark, path).health_habits, usage_log_incremental_load(spark, path, work))


def usage_sittings(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    return sessions.usage_sittings(usage_log_incremental_load(spark, path, work))


def active_respondents_daily(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    return sessions.active_respondents_daily(usage_log_incremental_load(spark, path, work), load_tables(spark, path).platforms)


# Whole respondents: each one's latest answers side by side

def _over_profile(analysis: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that runs an analysis over the wide profile of the tables stored at a path."""
    def job(spark: SparkSession, path: str) -> DataFrame:
        return analysis(profiles.respondent_wide_profile(load_tables(spark, path)))

    job.__name__, job.__doc__ = analysis.__name__, analysis.__doc__
    return job


productivity_drivers = _over_profile(habits.productivity_drivers)
demographic_insights = _over_profile(habits.demographic_insights)
app_effect_matched = _over_profile(habits.app_effect_matched)
burnout_days_estimate = _over_profile(habits.burnout_days_estimate)


def respondent_segments(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Respondents in four groups with similar habits. The profile is written first, since it is read in
    each round of the search for the groups."""
    return habits.respondent_segments(respondent_wide_profile(spark, path, output))


# Tables for others to build on

def clean_survey_build(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    return releases.clean_survey_build(load_tables(spark, path), output or work_dir(spark, "clean_survey_build", path))


def anonymous_survey_release(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    profile = profiles.respondent_wide_profile(load_tables(spark, path))
    return releases.anonymous_survey_release(profile, output or work_dir(spark, "anonymous_survey_release", path))
