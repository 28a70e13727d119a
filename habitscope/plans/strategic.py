"""Strategic dashboard analyses: headline KPIs, platform and age breakdowns, burnout matrix.

Every function takes the loaded ``Tables`` and returns a lazy DataFrame. Each analysis keeps its own
join population (an inner join on ``user_id`` keeping every pairing), as the published figures do;
aggregates are computed from collapsed sections (``habitscope.functions.weighted``) so that a
respondent with many rows never produces its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscope.functions import weighted as W
from habitscope.functions.expressions import is_number, one_row
from habitscope.operators.shaping import bin_floor, dense_matrix, share_of_total
from habitscope.session import split_hot_keys
from habitscope.sources.tables import Tables


def strategic_metrics(t: Tables) -> DataFrame:
    """Mean social time, perceived productivity, stress and job satisfaction, each over its own table."""
    return one_row(
        t.digital_behavior.agg(F.avg("daily_social_media_time").alias("avg_social_media_time")),
        t.productivity.agg(F.avg("perceived_productivity_score").alias("avg_productivity"),
                           F.avg("job_satisfaction_score").alias("avg_satisfaction")),
        t.health_habits.agg(F.avg("stress_level").alias("avg_stress")),
    ).select("avg_social_media_time", "avg_productivity", "avg_stress", "avg_satisfaction")


def productivity_by_age(t: Tables) -> DataFrame:
    """Mean actual productivity per age over respondents x productivity, ordered by age (NULL first)."""
    joined = W.combine(W.section(t.respondents, by=["age"]),
                       W.section(t.productivity, measures=["actual_productivity_score"]))
    return (joined.groupBy("age").agg(W.mean("actual_productivity_score").alias("avg_score"))
            .orderBy(F.col("age").asc_nulls_first()))


def platform_kpis(t: Tables) -> DataFrame:
    """Per preferred platform (as stored): mean social time, perceived productivity and stress among
    rows present in digital_behavior, respondents, productivity and health_habits."""
    joined = W.combine(
        W.section(t.digital_behavior, by=[F.col("social_platform_preference").alias("platform")],
                  measures=["daily_social_media_time"]),
        W.section(t.respondents),
        W.section(t.productivity, measures=["perceived_productivity_score"]),
        W.section(t.health_habits, measures=["stress_level"]),
    )
    return (joined.groupBy("platform").agg(
        W.mean("daily_social_media_time").alias("avg_usage"),
        W.mean("perceived_productivity_score").alias("avg_productivity"),
        W.mean("stress_level").alias("avg_stress"),
    ).orderBy(F.col("avg_productivity").desc_nulls_last(), F.col("platform").asc_nulls_first()))


def job_burnout_stress_matrix(t: Tables) -> DataFrame:
    """Mean stress per (job type, monthly burnout days) over respondents x work_routine x health_habits."""
    joined = W.combine(
        W.section(t.respondents, by=["job_type"]),
        W.section(t.work_routine, by=[F.col("days_feeling_burnout_per_month").alias("burnout_days")]),
        W.section(t.health_habits, measures=["stress_level"]),
    )
    return joined.groupBy("job_type", "burnout_days").agg(W.mean("stress_level").alias("avg_stress"))


def social_time_vs_productivity(t: Tables) -> DataFrame:
    """Row-level pairs of social time and perceived productivity for every joined combination."""
    split_hot_keys(t.spark)
    return (t.respondents.select("user_id")
            .join(t.digital_behavior.select("user_id", "daily_social_media_time"), "user_id")
            .join(t.productivity.select("user_id", "perceived_productivity_score"), "user_id"))


def stress_vs_screen_time(t: Tables) -> DataFrame:
    """Row-level pairs of screen time before sleep and stress level."""
    return (t.digital_behavior.select("user_id", "screen_time_before_sleep")
            .join(t.health_habits.select("user_id", "stress_level"), "user_id")
            .select("screen_time_before_sleep", "stress_level"))


def platform_preference(t: Tables) -> DataFrame:
    """Number of digital_behavior rows per preferred platform, exactly as stored."""
    return t.digital_behavior.groupBy("social_platform_preference").agg(F.count(F.lit(1)).alias("count"))


def job_satisfaction_by_platform(t: Tables) -> DataFrame:
    """Mean job satisfaction per preferred platform over digital_behavior x productivity."""
    joined = W.combine(W.section(t.digital_behavior, by=["social_platform_preference"]),
                       W.section(t.productivity, measures=["job_satisfaction_score"]))
    return joined.groupBy("social_platform_preference").agg(W.mean("job_satisfaction_score").alias("avg_satisfaction"))


def burnout_stress_dense_matrix(t: Tables) -> DataFrame:
    """Every observed job type with every observed burnout-day count; absent cells are 0.0, and a
    present cell with a NULL mean stays NULL. ``day_label`` reads '<n> days' ('null days' for NULL)."""
    grid = dense_matrix(job_burnout_stress_matrix(t), "job_type", "burnout_days", "avg_stress", fill=0.0)
    return grid.withColumn("day_label", F.concat(F.coalesce(F.col("burnout_days").cast("string"), F.lit("null")),
                                                 F.lit(" days")))


def screen_stress_histogram2d(t: Tables, x_width: float = 0.5, y_width: float = 1.0) -> DataFrame:
    """Row counts per (screen time, stress) cell of half-open bins from 0, over the joined pairs with
    both values numeric."""
    joined = W.combine(
        W.section(t.digital_behavior, by=[bin_floor("screen_time_before_sleep", x_width).alias("x_bin")],
                  where=is_number("screen_time_before_sleep")),
        W.section(t.health_habits, by=[bin_floor("stress_level", y_width).alias("y_bin")],
                  where=is_number("stress_level")),
    )
    return joined.groupBy("x_bin", "y_bin").agg(W.rows().cast("long").alias("count"))


def platform_preference_share(t: Tables) -> DataFrame:
    """Each preferred platform's percentage of all digital_behavior rows."""
    return share_of_total(platform_preference(t), "social_platform_preference", "count")
