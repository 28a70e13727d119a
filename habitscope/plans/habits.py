"""Analyses of whole respondents: each one's latest answers side by side (``profiles.respondent_wide_profile``).

All functions take the profile table. Repeated rows and earlier submissions play no part in it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitscope.functions.expressions import age_band, clean_label
from habitscope.operators.clustering import least_spread, nearest
from habitscope.operators.regression import Moments, fit
from habitscope.plans.profiles import WIDE_COLUMNS
from habitscope.plans.quality import VALID_RANGES, invalid

#: The profile's columns with their valid ranges.
RANGES = {name: VALID_RANGES[table][source] for table, columns in WIDE_COLUMNS.items() for source, name in columns.items() if source in VALID_RANGES.get(table, {})}

DEMOGRAPHICS = ("age_group", "gender", "job_type")


def valid(column: str) -> Column:
    """The answer where it is possible, else NULL."""
    return F.when(~invalid(column, *RANGES[column]), F.col(column))


def answered(*columns: str) -> Column:
    """True where all the answers are given and possible."""
    return reduce(lambda a, b: a & b, [valid(c).isNotNull() for c in columns])


def with_demographics(profile: DataFrame) -> DataFrame:
    """Respondents with a profile, with ``age_group`` and cleaned ``gender`` and ``job_type``."""
    return profile.where("has_profile").withColumns({"age_group": age_band("age"), "gender": clean_label("gender"), "job_type": clean_label("job_type")})


HABITS = ("daily_social_media_time", "number_of_notifications", "screen_time_before_sleep", "weekly_offline_hours", "sleep_hours", "stress_level",
          "breaks_during_work", "work_hours_per_day")


def productivity_drivers(profile: DataFrame) -> DataFrame:
    """How actual productivity changes with each of eight habits while the others stay equal: a least-squares
    fit over respondents with possible answers to all. ``effect`` is the change for one standard deviation
    of the habit. Where habits cannot be told apart (or one is constant), the figures are NULL."""
    columns = ("actual_productivity_score", *HABITS)
    moments = Moments.of(profile.where(answered(*columns)).select(*[F.col(c).cast("double").alias(c) for c in columns]), columns)
    found, spread = fit(moments), [None, *np.sqrt(np.diag(moments.covariances)[1:]).tolist()]
    rows = []
    for i, term in enumerate(("intercept", *HABITS)):
        value = None if found is None else float(found.coefficients[i])
        error = None if found is None or found.std_errors is None else float(found.std_errors[i])
        rows.append((term, value, error, None if value is None or spread[i] is None else value * spread[i], moments.rows))
    return profile.sparkSession.createDataFrame(rows, "term string, coefficient double, std_error double, effect double, rows long")


TRAITS = ("daily_social_media_time", "screen_time_before_sleep", "weekly_offline_hours", "sleep_hours", "stress_level", "days_feeling_burnout_per_month")


def respondent_segments(profile: DataFrame, segments: int = 4) -> DataFrame:
    """Respondents in groups with similar digital, sleep and stress habits, numbered by rising mean social
    media time. Respondents without a possible answer to each of the six questions are left out. Each
    answer counts by its standard deviation."""
    rows = profile.where(answered(*TRAITS)).select("user_id", *[F.col(c).cast("double").alias(c) for c in TRAITS])
    about = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in TRAITS for f in (F.avg, F.stddev_pop)]).first()
    if about[0] is None:
        return rows.select("user_id", F.lit(None).cast("int").alias("segment"))
    scaled = {c: (F.col(c) - about[f"avg_{c}"]) / F.lit(about[f"stddev_pop_{c}"] or 1.0) for c in TRAITS}
    points = rows.groupBy(*TRAITS).agg(F.count(F.lit(1)).cast("double").alias("weight")).withColumns(scaled)
    centres, means = least_spread(points, TRAITS, segments)
    order = np.argsort(means[:, 0], kind="stable")
    return rows.select("user_id", nearest([scaled[c] for c in TRAITS], centres[order]).alias("segment"))


#: The figures of the strategic dashboard, by the answer that each averages.
HEADLINES = {"avg_social_media_time": "daily_social_media_time", "avg_productivity": "perceived_productivity_score", "avg_stress": "stress_level", "avg_satisfaction": "job_satisfaction_score"}


def demographic_insights(profile: DataFrame) -> DataFrame:
    """The strategic headline figures for every group by age, gender and job, by each two of them, by each
    one, and for all together. Impossible answers are skipped."""
    rows = with_demographics(profile).select(*DEMOGRAPHICS, *[valid(c).alias(name) for name, c in HEADLINES.items()])
    unused = F.grouping_id()
    used = F.filter(F.array(*[F.when(unused.bitwiseAND(F.lit(4 >> i)) == 0, F.lit(c)) for i, c in enumerate(DEMOGRAPHICS)]), lambda c: c.isNotNull())
    found = rows.cube(*DEMOGRAPHICS).agg(F.array_join(used, ",").alias("grouped_by"), F.count(F.lit(1)).alias("respondents"), *[F.avg(c).alias(c) for c in HEADLINES])
    return found.select("grouped_by", *DEMOGRAPHICS, "respondents", *HEADLINES)


APPS = ("uses_focus_apps", "uses_wellbeing_apps")
OUTCOMES = ("actual_productivity_score", "stress_level", "sleep_hours", "days_feeling_burnout_per_month")


def app_effect_matched(profile: DataFrame) -> DataFrame:
    """How users of focus and wellbeing apps differ from others of the same age group, gender and job: the
    groups' differences weighted by their users, with the standard error, beside the plain difference.
    Groups with fewer than two on either side are left out."""
    rows = with_demographics(profile)
    pairs = [F.struct(F.lit(a).alias("app"), F.lit(o).alias("outcome"), F.when(F.col(a).isin(0, 1), F.col(a)).alias("user"), valid(o).cast("double").alias("y")) for a in APPS for o in OUTCOMES]
    empty = rows.sparkSession.createDataFrame([(a, o) for a in APPS for o in OUTCOMES], "app string, outcome string")
    long = rows.select(*DEMOGRAPHICS, F.explode(F.array(*pairs)).alias("p")).select(*DEMOGRAPHICS, "p.*").where("user is not null and y is not null")
    side = lambda f, flag: f(F.when(F.col("user") == flag, F.col("y")))
    groups = long.groupBy("app", "outcome", *DEMOGRAPHICS).agg(*[side(f, flag).alias(f"{name}{flag}") for flag in (0, 1) for name, f in (("n", F.count), ("sum", F.sum), ("mean", F.avg), ("var", F.var_samp))])
    matched, n = (F.col("n0") >= 2) & (F.col("n1") >= 2), F.col("n1").cast("double")
    of = lambda value: F.sum(F.when(matched, value))
    total = of(n)
    found = groups.groupBy("app", "outcome").agg(
        (F.try_divide(F.sum("sum1"), F.sum("n1").cast("double")) - F.try_divide(F.sum("sum0"), F.sum("n0").cast("double"))).alias("raw_difference"),
        of(F.col("n1")).alias("users"), of(F.col("n0")).alias("non_users"), (of(n * (F.col("mean1") - F.col("mean0"))) / total).alias("matched_difference"),
        (F.sqrt(of(n * n * (F.col("var1") / F.col("n1") + F.col("var0") / F.col("n0")))) / total).alias("std_error"))
    return empty.join(found, ["app", "outcome"], "left").fillna({"users": 0, "non_users": 0})


#: Answers that burnout days are estimated from.
SIGNS = ("daily_social_media_time", "screen_time_before_sleep", "weekly_offline_hours", "sleep_hours", "stress_level")
FOLDS, LEAST_ROWS = 20, 50


def burnout_days_estimate(profile: DataFrame) -> DataFrame:
    """Each respondent's monthly burnout days as stated, and as estimated from other answers.

    Respondents are dealt into folds, and a fold is estimated by a least-squares fit over the other folds,
    so nobody's own statement has a part in their estimate. A missing or impossible answer counts as the
    others' mean. Where the others are too few for a fit, the estimate is the mean of their statements."""
    days, low, high = "days_feeling_burnout_per_month", 0, 31
    rows = profile.select("user_id", valid(days).alias("stated_days"), *[valid(c).cast("double").alias(c) for c in SIGNS]).withColumn("fold", F.pmod(F.xxhash64("user_id"), F.lit(FOLDS)).cast("int"))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ("stated_days", *SIGNS)])
    columns = ("stated_days", *SIGNS)
    parts = {r["fold"]: Moments.read(r, len(columns)) for r in rows.where(complete).groupBy("fold").agg(*Moments.aggregates(columns)).collect()}
    models = []
    for fold in range(FOLDS):
        others = Moments.pooled([m for f, m in parts.items() if f != fold])
        found = fit(others) if others and others.rows >= LEAST_ROWS else None
        models.append(None if found is None else [*found.coefficients.tolist(), *others.means[1:].tolist()])
    model = F.element_at(F.array(*[F.lit(None).cast("array<double>") if m is None else F.array(*map(F.lit, m)) for m in models]), F.col("fold") + 1)
    fitted = reduce(lambda a, b: a + b, [F.col("m")[i + 1] * F.coalesce(c, F.col("m")[i + 1 + len(SIGNS)]) for i, c in enumerate(SIGNS)], F.col("m")[0])
    total = rows.agg(F.coalesce(F.sum("stated_days"), F.lit(0)).alias("all_days"), F.count("stated_days").alias("all_stated"))
    own = F.col("stated_days")
    mean = F.try_divide((F.col("all_days") - F.coalesce(own, F.lit(0))).cast("double"), (F.col("all_stated") - own.isNotNull().cast("int")).cast("double"))
    estimate = F.coalesce(F.when(fitted.isNotNull(), F.greatest(F.lit(float(low)), F.least(F.lit(float(high)), fitted))), mean)
    return rows.withColumn("m", model).crossJoin(total).select("user_id", "stated_days", estimate.alias("estimated_days"))
