"""Results shaped for dashboard display: KPI cards, rounded tables, wide pivots and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscope.functions.expressions import one_row, rate, round_display, round_half_up
from habitscope.operators.shaping import chart_series, pivot_wide
from habitscope.plans import strategic, tactical
from habitscope.sources.tables import Tables

# Cards rounded to one decimal, in display order: (card, source column).
ONE_DECIMAL_CARDS = ("avg_social_media_time", "avg_satisfaction", "avg_notifications", "avg_weekly_offline",
                     "avg_burnout_days")


def kpi_cards(t: Tables) -> DataFrame:
    """Headline figures for the dashboard cards, one row per card, rounded for display.

    The focus-app rate is a whole number (halves up); the respondent count is the number of
    distinct user_id values in respondents."""
    # One aggregate per table, so each table is scanned once.
    figures = one_row(
        t.digital_behavior.agg(F.avg("daily_social_media_time").alias("avg_social_media_time"),
                               F.avg("number_of_notifications").alias("avg_notifications"),
                               F.avg("weekly_offline_hours").alias("avg_weekly_offline")),
        t.productivity.agg(F.avg("job_satisfaction_score").alias("avg_satisfaction")),
        t.digital_wellbeing.agg(rate(F.col("uses_focus_apps") == 1).alias("focus_app_usage_rate")),
        t.work_routine.agg(F.avg("days_feeling_burnout_per_month").alias("avg_burnout_days")),
        t.respondents.agg(F.count_distinct("user_id").cast("double").alias("total_users")),
    )
    cards = [F.struct(F.lit(c).alias("card"), F.round(F.col(c), 1).cast("double").alias("value"))
             for c in ONE_DECIMAL_CARDS]
    cards.append(F.struct(F.lit("focus_app_usage_rate").alias("card"),
                          round_half_up(F.col("focus_app_usage_rate")).cast("double").alias("value")))
    cards.append(F.struct(F.lit("total_users").alias("card"), F.col("total_users").alias("value")))
    return figures.select(F.explode(F.array(*cards)).alias("c")).select("c.*")


def round_for_display(df: DataFrame, digits: int = 1) -> DataFrame:
    """Round every floating-point column to ``digits`` decimals (halves away from zero), keeping
    the other columns and the row order."""
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    return df.select(*[round_display(c, digits) if c in doubles else F.col(c) for c in df.columns])


def platform_kpis_display(t: Tables) -> DataFrame:
    """The per-platform KPI table rounded to one decimal, in the unrounded order."""
    return round_for_display(strategic.platform_kpis(t), 1)


def burnout_stress_matrix_wide(t: Tables) -> DataFrame:
    """The dense job x burnout-days stress grid pivoted wide: one row per job type, one column per
    observed burnout-day count ('<n> days'), absent cells 0.0."""
    return pivot_wide(strategic.burnout_stress_dense_matrix(t).drop("day_label"),
                      "job_type", "burnout_days", "avg_stress")


def platform_usage_chart_series(t: Tables) -> DataFrame:
    """Mean minutes per platform as a bar-chart series, in the ranking order."""
    return chart_series(tactical.platform_usage_time(t), "bar", "platform", "minutes")
