"""Operational dashboard analyses: focus apps, notifications, offline time, sleep and burnout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscope.functions import weighted as W
from habitscope.functions.expressions import notification_band, one_row, rate, round_half_up
from habitscope.operators.shaping import cohort_pair, score_profile
from habitscope.operators.stats import box_fences, box_outliers, box_summary
from habitscope.sources.tables import Tables

FOCUS_FACTOR = 0.8  # weight of perceived productivity for respondents without a focus app
WELLBEING_CATEGORIES = (
    ("work_life_score", "Work-Life Balance"),
    ("sleep_score", "Sleep Quality"),
    ("focus_score", "Focus Time"),
    ("stress_score", "Stress Management"),
)


def operational_metrics(t: Tables) -> DataFrame:
    """Focus-app usage rate over all digital_wellbeing rows, and mean notifications, weekly offline
    hours and burnout days, each over its own whole table."""
    return one_row(
        t.digital_wellbeing.agg(rate(F.col("uses_focus_apps") == 1).alias("focus_app_usage_rate")),
        t.digital_behavior.agg(F.avg("number_of_notifications").alias("avg_notifications"),
                               F.avg("weekly_offline_hours").alias("avg_weekly_offline")),
        t.work_routine.agg(F.avg("days_feeling_burnout_per_month").alias("avg_burnout_days")),
    )


def notification_types(t: Tables) -> DataFrame:
    """Joined-row counts and mean perceived productivity per notification band, largest first."""
    joined = W.combine(W.section(t.digital_behavior, by=[notification_band().alias("notification_type")]),
                       W.section(t.productivity, measures=["perceived_productivity_score"]))
    return (joined.groupBy("notification_type").agg(
        W.rows().cast("long").alias("count"), W.mean("perceived_productivity_score").alias("avg_productivity"))
        .orderBy(F.col("count").desc(), F.col("notification_type").asc()))


def wellbeing_metrics(t: Tables, focus_factor: float = FOCUS_FACTOR) -> DataFrame:
    """Work-life, sleep, focus and stress-management scores (not clamped to 0-10)."""
    wr = t.work_routine.agg((F.lit(10.0) - F.avg("days_feeling_burnout_per_month") / F.lit(3.0)).alias("work_life_score"))
    hh = t.health_habits.agg(F.avg(F.col("sleep_hours") / F.lit(8.0) * F.lit(10.0)).alias("sleep_score"),
                             F.avg(F.lit(10.0) - F.col("stress_level")).alias("stress_score"))
    factor = F.when(F.col("uses_focus_apps") == 1, F.lit(1.0)).otherwise(F.lit(focus_factor))
    focus = W.combine(W.section(t.digital_wellbeing, by=[factor.alias("factor")]),
                      W.section(t.productivity, measures=["perceived_productivity_score"]))
    focus = focus.agg(F.try_divide(F.sum(F.col("factor") * F.col("perceived_productivity_score__sum")),
                                   W.count("perceived_productivity_score").cast("double")).alias("focus_score"))
    return one_row(wr, hh, focus).select("work_life_score", "sleep_score", "focus_score", "stress_score")


def offline_vs_sleep(t: Tables) -> DataFrame:
    """Row-level pairs of daily offline hours (weekly / 7) and sleep hours."""
    return (t.digital_behavior.select("user_id", (F.col("weekly_offline_hours") / F.lit(7.0)).alias("daily_offline_hours"))
            .join(t.health_habits.select("user_id", "sleep_hours"), "user_id")
            .select("daily_offline_hours", "sleep_hours"))


def offline_hours_vs_sleep(t: Tables) -> DataFrame:
    """The offline-versus-sleep pairs under their second published name."""
    return offline_vs_sleep(t)


def focus_app_vs_productivity(t: Tables) -> DataFrame:
    """Mean perceived productivity per focus-app flag value (NULL and invalid values included)."""
    joined = W.combine(W.section(t.digital_wellbeing, by=["uses_focus_apps"]),
                       W.section(t.productivity, measures=["perceived_productivity_score"]))
    return joined.groupBy("uses_focus_apps").agg(
        W.mean("perceived_productivity_score").alias("avg_perceived_productivity"))


def notifications_vs_burnout(t: Tables) -> DataFrame:
    """Row-level pairs of daily notifications and monthly burnout days."""
    return (t.digital_behavior.select("user_id", "number_of_notifications")
            .join(t.work_routine.select("user_id", "days_feeling_burnout_per_month"), "user_id")
            .select("number_of_notifications", "days_feeling_burnout_per_month"))


def weekly_offline_vs_productivity(t: Tables) -> DataFrame:
    """Row-level pairs of weekly offline hours and perceived productivity."""
    return (t.digital_behavior.select("user_id", "weekly_offline_hours")
            .join(t.productivity.select("user_id", "perceived_productivity_score"), "user_id")
            .select("weekly_offline_hours", "perceived_productivity_score"))


def offline_hours_binned_productivity(t: Tables) -> DataFrame:
    """Mean perceived productivity per whole number of weekly offline hours (halves up), in bin order.
    A NULL in either column counts as 0 and stays in the divisor."""
    bin_ = round_half_up(F.coalesce(F.col("weekly_offline_hours"), F.lit(0.0))).cast("long")
    joined = W.combine(
        W.section(t.digital_behavior, by=[bin_.alias("offline_hours")]),
        W.section(t.productivity, measures={"score": F.coalesce(F.col("perceived_productivity_score"), F.lit(0.0))}),
    )
    return (joined.groupBy("offline_hours").agg(W.mean("score").alias("avg_productivity"))
            .orderBy("offline_hours"))


def focus_app_cohort_pair(t: Tables) -> DataFrame:
    """Two bars in fixed order: users (flag 1) and non-users (flag 0) of focus apps; missing is 0.0."""
    return cohort_pair(focus_app_vs_productivity(t), "uses_focus_apps", "avg_perceived_productivity")


# Notification ranges of the burnout box plot: at most 50, 51 to 100, above 100.
BOX_BANDS = (("Low (0-50)", 50), ("Medium (51-100)", 100))
BOX_TOP_BAND = "High (101+)"


def _box_band():
    c = F.col("number_of_notifications")
    expr = F.when(c <= BOX_BANDS[0][1], F.lit(BOX_BANDS[0][0]))
    for label, upper in BOX_BANDS[1:]:
        expr = expr.when(c <= upper, F.lit(label))
    return expr.otherwise(F.lit(BOX_TOP_BAND))


def _burnout_by_band(t: Tables) -> DataFrame:
    """Collapsed (band, burnout days, rows) over the complete joined pairs."""
    joined = W.combine(
        W.section(t.digital_behavior, by=[_box_band().alias("band")], where=F.col("number_of_notifications").isNotNull()),
        W.section(t.work_routine, by=["days_feeling_burnout_per_month"],
                  where=F.col("days_feeling_burnout_per_month").isNotNull()),
    )
    return joined.groupBy("band", "days_feeling_burnout_per_month").agg(W.rows().alias("w__"))


def notification_burnout_box_summary(t: Tables) -> DataFrame:
    """Box-plot summary of burnout days per notification range, exact interpolated quartiles."""
    return box_summary(_burnout_by_band(t), "band", "days_feeling_burnout_per_month", weight="w__")


def notification_burnout_box_approx(t: Tables) -> DataFrame:
    """The box-plot summary with quartiles taken as the data values nearest the exact positions
    (within half a rank), read from the collapsed (band, days, rows) histogram, so no joined row
    is ever materialised."""
    return box_summary(_burnout_by_band(t), "band", "days_feeling_burnout_per_month", weight="w__", approx=True)


def notification_burnout_box_outliers(t: Tables) -> DataFrame:
    """The joined rows whose burnout days lie strictly outside their range's fences, with repeats. Only
    burnout days outside some range's fences are joined at all."""
    summary = notification_burnout_box_summary(t)
    summary = t.spark.createDataFrame(summary.collect(), summary.schema)  # a row for each of the three ranges
    pairs = (t.digital_behavior.where(F.col("number_of_notifications").isNotNull())
             .select("user_id", _box_band().alias("band"), "number_of_notifications")
             .join(_outside_some_fence(t.work_routine, summary).select("user_id", "days_feeling_burnout_per_month"), "user_id"))
    outside = box_outliers(pairs, summary, "band", "days_feeling_burnout_per_month")
    return outside.select("band", "number_of_notifications", "days_feeling_burnout_per_month")


def _outside_some_fence(work: DataFrame, summary: DataFrame) -> DataFrame:
    """The rows that are an outlier in at least one range."""
    low, high = box_fences(F.col("q1"), F.col("q3"))
    limits = summary.agg(F.max(low).alias("low__"), F.min(high).alias("high__"))
    days = F.col("days_feeling_burnout_per_month")
    return work.crossJoin(F.broadcast(limits)).where((days < F.col("low__")) | (days > F.col("high__"))).drop("low__", "high__")


def wellbeing_score_profile(t: Tables) -> DataFrame:
    """The four wellbeing scores as ordered rows for a radar chart."""
    return score_profile(wellbeing_metrics(t), WELLBEING_CATEGORIES)
