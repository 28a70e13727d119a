"""Tactical dashboard analyses: breaks, age and job breakdowns, platform time and wellbeing apps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitscope.functions import weighted as W
from habitscope.functions.expressions import age_band, one_row
from habitscope.session import split_hot_keys
from habitscope.sources.tables import Tables

HEAVY_HOURS = 3.0  # daily social time above which a respondent is a heavy user
LIGHT_HOURS = 1.0  # daily social time below which a respondent is a light user


def _age_job_productivity(t: Tables) -> DataFrame:
    """respondents x productivity collapsed to (age, job_type) with the actual-productivity sums.
    Both "most productive" figures group this one frame, so Spark plans it, and shuffles it, once."""
    return W.combine(W.section(t.respondents, by=["age", "job_type"]),
                     W.section(t.productivity, measures=["actual_productivity_score"]))


def _best_group(joined: DataFrame, key: str, name: str) -> DataFrame:
    """The value of ``key`` whose group has the highest mean actual productivity.

    Groups with a NULL mean never win; ties go to the smallest key, NULL first. The top-1 is a
    bounded ``TakeOrderedAndProject``; the global ``first`` keeps one row even when nothing qualifies.
    """
    means = joined.groupBy(key).agg(W.mean("actual_productivity_score").alias("m__")).where(F.col("m__").isNotNull())
    top = means.orderBy(F.col("m__").desc(), F.col(key).asc_nulls_first()).limit(1)
    return top.agg(F.first(key).alias(name))


def productivity_impact(t: Tables, heavy: float = HEAVY_HOURS, light: float = LIGHT_HOURS) -> DataFrame:
    """(mean actual of heavy users - mean actual of light users) / mean actual of all rows x 100,
    over digital_behavior x productivity."""
    social = F.col("daily_social_media_time")
    cohort = F.when(social > heavy, F.lit("heavy")).when(social < light, F.lit("light"))
    joined = W.combine(W.section(t.digital_behavior, by=[cohort.alias("cohort")]),
                       W.section(t.productivity, measures=["actual_productivity_score"]))

    def cohort_mean(label: str) -> Column:
        s = F.sum(F.when(F.col("cohort") == label, F.col("actual_productivity_score__sum")))
        n = F.sum(F.when(F.col("cohort") == label, F.col("actual_productivity_score__n")))
        return F.try_divide(s, n.cast("double"))

    return joined.agg(
        (F.try_divide(cohort_mean("heavy") - cohort_mean("light"), W.mean("actual_productivity_score"))
         * F.lit(100.0)).alias("productivity_impact"))


def tactical_metrics(t: Tables, defaults: dict | None = None) -> DataFrame:
    """Mean breaks, the most productive age and job type, and social media's impact on productivity,
    all computed from the data; a figure that is undefined is NULL, or ``defaults[column]`` when
    given (for display fallbacks)."""
    age_job = _age_job_productivity(t)
    record = one_row(
        t.work_routine.agg(F.avg("breaks_during_work").alias("avg_breaks")),
        _best_group(age_job, "age", "most_productive_age"),
        _best_group(age_job, "job_type", "most_productive_job"),
        productivity_impact(t),
    )
    if not defaults:
        return record
    return record.select(*[F.coalesce(F.col(c), F.lit(defaults[c]).cast(record.schema[c].dataType)).alias(c)
                           if c in defaults else F.col(c) for c in record.columns])


def breaks_vs_stress(t: Tables) -> DataFrame:
    """Row-level triples of breaks, stress and actual productivity where all three are present."""
    split_hot_keys(t.spark)
    return (t.work_routine.where(F.col("breaks_during_work").isNotNull())
            .select("user_id", F.col("breaks_during_work").alias("breaks_per_day"))
            .join(t.health_habits.where(F.col("stress_level").isNotNull()).select("user_id", "stress_level"), "user_id")
            .join(t.productivity.where(F.col("actual_productivity_score").isNotNull())
                  .select("user_id", F.col("actual_productivity_score").alias("productivity_score")), "user_id")
            .select("breaks_per_day", "stress_level", "productivity_score"))


def age_vs_productivity(t: Tables) -> DataFrame:
    """Mean actual productivity per age band, ordered by the band's youngest age (NULL-only band first)."""
    respondents = t.respondents.withColumn("age_group", age_band())
    rs = respondents.groupBy("user_id", "age_group").agg(F.count(F.lit(1)).alias(W.ROWS), F.min("age").alias("min_age"))
    joined = W.combine(rs, W.section(t.productivity, measures=["actual_productivity_score"]))
    return (joined.groupBy("age_group").agg(W.mean("actual_productivity_score").alias("avg_productivity"),
                                            F.min("min_age").alias("min_age"))
            .orderBy(F.col("min_age").asc_nulls_first(), "age_group").drop("min_age"))


def age_productivity_scatter(t: Tables) -> DataFrame:
    """Row-level pairs of age and actual productivity."""
    return (t.respondents.select("user_id", "age")
            .join(t.productivity.select("user_id", "actual_productivity_score"), "user_id")
            .select("age", "actual_productivity_score"))


def social_media_by_job_type(t: Tables) -> DataFrame:
    """Mean daily social media time per job type as stored, highest first."""
    joined = W.combine(W.section(t.respondents, by=["job_type"]),
                       W.section(t.digital_behavior, measures=["daily_social_media_time"]))
    return (joined.groupBy("job_type").agg(W.mean("daily_social_media_time").alias("avg_usage"))
            .orderBy(F.col("avg_usage").desc_nulls_last(), F.col("job_type").asc_nulls_first()))


def gender_job_productivity(t: Tables) -> DataFrame:
    """Mean actual productivity per (gender, job type) as stored."""
    joined = W.combine(W.section(t.respondents, by=["gender", "job_type"]),
                       W.section(t.productivity, measures=["actual_productivity_score"]))
    return joined.groupBy("gender", "job_type").agg(W.mean("actual_productivity_score").alias("avg_productivity"))


def sleep_productivity(t: Tables, hours: str = "work") -> DataFrame:
    """Row-level pairs published as ``sleep_hours`` and ``productivity_score``.

    The published dataset carries daily work hours under the name ``sleep_hours``; that is the
    default. ``hours='sleep'`` pairs health_habits.sleep_hours instead.
    """
    split_hot_keys(t.spark)
    prod = (t.productivity.where(F.col("actual_productivity_score").isNotNull())
            .select("user_id", F.col("actual_productivity_score").alias("productivity_score")))
    if hours == "sleep":
        left = t.health_habits.where(F.col("sleep_hours").isNotNull()).select("user_id", "sleep_hours")
    else:
        left = (t.work_routine.where(F.col("work_hours_per_day").isNotNull())
                .select("user_id", F.col("work_hours_per_day").alias("sleep_hours")))
    return (t.respondents.select("user_id").join(left, "user_id").join(prod, "user_id")
            .select("sleep_hours", "productivity_score"))


def _usage_by_platform_id(t: Tables) -> DataFrame:
    """The usage log collapsed per platform_id: rows, and the sum and count of non-NULL minutes.
    Partial aggregation shrinks the log to one row per platform per task before any shuffle."""
    return t.social_platform_usage.groupBy("platform_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("estimated_time_spent").alias("minutes_sum"),
        F.count("estimated_time_spent").alias("minutes_n"),
    )


def usage_by_platform_name(t: Tables) -> DataFrame:
    """Usage pooled per platform name (ids sharing a name pooled, unknown ids dropped): sessions,
    minutes_sum and minutes_n. The join runs after aggregation, on a few rows per platform."""
    return (_usage_by_platform_id(t).join(t.platforms, "platform_id").groupBy(F.col("name").alias("platform"))
            .agg(F.sum("sessions").alias("sessions"), F.sum("minutes_sum").alias("minutes_sum"),
                 F.sum("minutes_n").alias("minutes_n")))


def platform_usage_time(t: Tables) -> DataFrame:
    """Mean logged minutes per platform name, highest first (NULL last, ties by name)."""
    pooled = usage_by_platform_name(t)
    return (pooled.select("platform", F.try_divide(F.col("minutes_sum"), F.col("minutes_n").cast("double")).alias("minutes"))
            .orderBy(F.col("minutes").desc_nulls_last(), F.col("platform").asc()))


COHORT_METRICS = (("productivity", "productivity", "productivity_score"),
                  ("stress", "work_routine", "stress_level"),
                  ("focus", "productivity", "focus_score"))


def wellbeing_app_impact(t: Tables, productivity_column: str = "productivity_score",
                         focus_column: str = "focus_score", stress_column: str = "stress_level") -> DataFrame:
    """Mean productivity, work stress and focus for wellbeing-app users and non-users; always two rows.

    ``app_users`` is the group with the largest non-zero flag present; ``non_users`` the flag-0 group,
    or the NULL-flag group when no row has flag 0. Groups are never pooled. A cohort without rows
    gives 0.0; a cohort with rows but no values gives NULL. The productivity and focus measures are
    productivity columns and the stress measure a work_routine column; other columns of those
    tables may be named instead of the newer optional questions.
    """
    t.require("productivity", productivity_column, focus_column)
    t.require("work_routine", stress_column)
    t.require("digital_wellbeing", "uses_wellbeing_apps")
    joined = W.combine(
        W.section(t.respondents),
        W.section(t.digital_wellbeing, by=[F.col("uses_wellbeing_apps").alias("flag")]),
        W.section(t.productivity, measures={"productivity_score": F.col(productivity_column),
                                            "focus_score": F.col(focus_column)}),
        W.section(t.work_routine, measures={"work_stress": F.col(stress_column)}),
    )
    groups = joined.groupBy("flag").agg(
        W.mean("productivity_score").alias("productivity"),
        W.mean("work_stress").alias("stress"),
        W.mean("focus_score").alias("focus"),
    )
    stats = F.struct("productivity", "stress", "focus")
    picked = groups.agg(
        F.max_by(F.when((F.col("flag") != 0), stats), F.when(F.col("flag") != 0, F.col("flag"))).alias("app_users"),
        F.coalesce(F.first(F.when(F.col("flag") == 0, stats), ignorenulls=True),
                   F.first(F.when(F.col("flag").isNull(), stats), ignorenulls=True)).alias("non_users"),
        F.max(F.when(F.col("flag") != 0, F.lit(True))).alias("has_app"),
        F.max(F.when((F.col("flag") == 0) | F.col("flag").isNull(), F.lit(True))).alias("has_non"),
    )

    def cohort(pos: int, label: str, present: str) -> Column:
        return F.struct(
            F.lit(pos).alias("pos"), F.lit(label).alias("cohort"),
            *[F.when(F.col(present).isNull(), F.lit(0.0)).otherwise(F.col(f"{label}.{m}")).alias(m)
              for m, _, _ in COHORT_METRICS])

    return (picked.select(F.explode(F.array(cohort(0, "app_users", "has_app"), cohort(1, "non_users", "has_non")))
                          .alias("c")).select("c.*").orderBy("pos").drop("pos"))
