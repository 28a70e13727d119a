"""Analyses beyond the published endpoints: cohort profiles, descriptive statistics, correlations,
least-squares trend lines and more histograms, all over the same join populations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitscope.functions import weighted as W
from habitscope.functions.expressions import age_band, is_number, notification_band
from habitscope.operators.shaping import bin_floor
from habitscope.operators.stats import correlation_from_moments, describe_stats, trend_from_moments
from habitscope.sources.schema import MEASURES, RESPONDENT_TABLES
from habitscope.sources.tables import Tables


def focus_app_cohort_profile(t: Tables) -> DataFrame:
    """Per focus-app flag value: joined rows and mean perceived and actual productivity, stress and sleep."""
    joined = W.combine(
        W.section(t.digital_wellbeing, by=["uses_focus_apps"]),
        W.section(t.productivity, measures=["perceived_productivity_score", "actual_productivity_score"]),
        W.section(t.health_habits, measures=["stress_level", "sleep_hours"]),
    )
    return joined.groupBy("uses_focus_apps").agg(
        W.rows().cast("long").alias("rows"),
        W.mean("perceived_productivity_score").alias("avg_perceived_productivity"),
        W.mean("actual_productivity_score").alias("avg_actual_productivity"),
        W.mean("stress_level").alias("avg_stress"),
        W.mean("sleep_hours").alias("avg_sleep"),
    )


def age_band_job_matrix(t: Tables) -> DataFrame:
    """Joined rows and mean actual productivity per (age band, job type)."""
    joined = W.combine(W.section(t.respondents, by=[age_band().alias("age_group"), "job_type"]),
                       W.section(t.productivity, measures=["actual_productivity_score"]))
    return joined.groupBy("age_group", "job_type").agg(
        W.rows().cast("long").alias("rows"), W.mean("actual_productivity_score").alias("avg_productivity"))


def notification_band_stress(t: Tables) -> DataFrame:
    """Joined rows, mean stress and mean sleep per notification band, largest first."""
    joined = W.combine(W.section(t.digital_behavior, by=[notification_band().alias("notification_type")]),
                       W.section(t.health_habits, measures=["stress_level", "sleep_hours"]))
    return (joined.groupBy("notification_type").agg(
        W.rows().cast("long").alias("count"), W.mean("stress_level").alias("avg_stress"),
        W.mean("sleep_hours").alias("avg_sleep"))
        .orderBy(F.col("count").desc(), F.col("notification_type").asc()))


def social_time_cohort(light: float = 1.0, heavy: float = 3.0) -> Column:
    """light below ``light`` hours, heavy above ``heavy``, moderate between (inclusive), unknown if missing."""
    s = F.col("daily_social_media_time")
    return (F.when(s.isNull() | F.isnan(s), F.lit("unknown")).when(s < light, F.lit("light"))
            .when(s > heavy, F.lit("heavy")).otherwise(F.lit("moderate")))


def social_time_cohort_profile(t: Tables) -> DataFrame:
    """Light, moderate and heavy social media users compared on productivity, stress and sleep."""
    joined = W.combine(
        W.section(t.digital_behavior, by=[social_time_cohort().alias("cohort")]),
        W.section(t.productivity, measures=["actual_productivity_score", "perceived_productivity_score"]),
        W.section(t.health_habits, measures=["stress_level", "sleep_hours"]),
    )
    return joined.groupBy("cohort").agg(
        W.rows().cast("long").alias("rows"),
        W.mean("actual_productivity_score").alias("avg_actual_productivity"),
        W.mean("perceived_productivity_score").alias("avg_perceived_productivity"),
        W.mean("stress_level").alias("avg_stress"),
        W.mean("sleep_hours").alias("avg_sleep"),
    )


def offline_sleep_histogram2d(t: Tables, x_width: float = 1.0, y_width: float = 0.5) -> DataFrame:
    """Row counts per (daily offline hours, sleep hours) cell of half-open bins from 0."""
    daily = F.col("weekly_offline_hours") / F.lit(7.0)
    joined = W.combine(
        W.section(t.digital_behavior, by=[bin_floor(daily, x_width).alias("x_bin")], where=is_number("weekly_offline_hours")),
        W.section(t.health_habits, by=[bin_floor("sleep_hours", y_width).alias("y_bin")], where=is_number("sleep_hours")),
    )
    return joined.groupBy("x_bin", "y_bin").agg(W.rows().cast("long").alias("count"))


# Descriptive statistics

def actual_productivity_stats(t: Tables) -> DataFrame:
    """count, min, max, mean, median and population standard deviation of actual productivity."""
    return describe_stats(t.productivity, "actual_productivity_score")


def actual_productivity_stats_by_job(t: Tables) -> DataFrame:
    """The same statistics per job type over respondents x productivity (every pairing).

    The join is collapsed to (job type, score, rows) first, and the statistics are weighted."""
    joined = W.combine(
        W.section(t.respondents, by=["job_type"]),
        W.section(t.productivity, by=["actual_productivity_score"], where=F.col("actual_productivity_score").isNotNull()),
    )
    collapsed = joined.groupBy("job_type", "actual_productivity_score").agg(W.rows().alias("w__"))
    return describe_stats(collapsed, "actual_productivity_score", by=["job_type"], weight="w__")


def measure_descriptive_stats(t: Tables) -> DataFrame:
    """Statistics of every numeric measure of every respondent table, over values that are neither
    NULL nor NaN: one row per measure even when the table is empty (NULL statistics, count 0).

    Each table is one global aggregate over all its measures (partial aggregates per task, merged
    once), unpivoted to a row per measure; no shuffle by column is needed."""
    parts = []
    for name in RESPONDENT_TABLES:
        aggs, stats = [], []
        for i, m in enumerate(MEASURES[name]):
            v = F.when(is_number(m), F.col(m).cast("double"))
            aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
                     F.avg(v).alias(f"mean{i}"), F.median(v).alias(f"med{i}"), F.stddev_pop(v).alias(f"sd{i}")]
            stats.append(F.struct(F.lit(m).alias("column_name"), F.col(f"n{i}").alias("count"),
                                  F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
                                  F.col(f"mean{i}").alias("mean"), F.col(f"med{i}").alias("median"),
                                  F.col(f"sd{i}").alias("std_dev")))
        row = t[name].agg(*aggs)
        parts.append(row.select(F.lit(name).alias("table_name"), F.explode(F.array(*stats)).alias("s"))
                     .select("table_name", "s.*"))
    return reduce(DataFrame.unionByName, parts)


# Scatter pairs: correlation and trend lines

@dataclass(frozen=True)
class Side:
    table: str
    value: str | None = None  # SQL expression of the pair coordinate this side supplies, if any
    where: str | None = None  # SQL condition on the rows the extract keeps


# The published scatter pairs: (pair, x name, y name, x side, y side, other sides of the join).
PAIRS: tuple[tuple[str, str, str, Side, Side, tuple[Side, ...]], ...] = (
    ("social_time_vs_productivity", "daily_social_media_time", "perceived_productivity_score",
     Side("digital_behavior", "daily_social_media_time"), Side("productivity", "perceived_productivity_score"),
     (Side("respondents"),)),
    ("stress_vs_screen_time", "screen_time_before_sleep", "stress_level",
     Side("digital_behavior", "screen_time_before_sleep"), Side("health_habits", "stress_level"), ()),
    ("offline_vs_sleep", "daily_offline_hours", "sleep_hours",
     Side("digital_behavior", "weekly_offline_hours / 7.0D"), Side("health_habits", "sleep_hours"), ()),
    ("notifications_vs_burnout", "number_of_notifications", "days_feeling_burnout_per_month",
     Side("digital_behavior", "number_of_notifications"), Side("work_routine", "days_feeling_burnout_per_month"), ()),
    ("weekly_offline_vs_productivity", "weekly_offline_hours", "perceived_productivity_score",
     Side("digital_behavior", "weekly_offline_hours"), Side("productivity", "perceived_productivity_score"), ()),
    ("breaks_vs_stress", "breaks_per_day", "stress_level",
     Side("work_routine", "breaks_during_work"), Side("health_habits", "stress_level"),
     (Side("productivity", where="actual_productivity_score IS NOT NULL"),)),
    ("breaks_vs_stress", "breaks_per_day", "productivity_score",
     Side("work_routine", "breaks_during_work"), Side("productivity", "actual_productivity_score"),
     (Side("health_habits", where="stress_level IS NOT NULL"),)),
    ("age_productivity_scatter", "age", "actual_productivity_score",
     Side("respondents", "age"), Side("productivity", "actual_productivity_score"), ()),
    ("sleep_productivity", "sleep_hours", "productivity_score",
     Side("work_routine", "work_hours_per_day"), Side("productivity", "actual_productivity_score"),
     (Side("respondents"),)),
)


def pair_moments(t: Tables) -> DataFrame:
    """n, the sums of x, y, x^2, y^2 and xy, and the extremes of x and y for every scatter pair, over its joined rows with
    both values numeric.

    For one user the joined rows are all combinations of that user's rows on each side, so
    sum(x) over the pairs is sum(x on x's side) times the row counts of the other sides, and
    sum(xy) = sum(x) * sum(y). The five tables are therefore unioned and reduced, in one
    aggregation by user_id (combined map-side, so a heavy user costs no more than a light one),
    to per-user counts and sums for every side of every pair; a global aggregate multiplies them
    out. A user missing from a side has count 0 there, which is exactly the inner join.
    """
    tables = sorted({s.table for _, _, _, xs, ys, others in PAIRS for s in (xs, ys, *others)})
    per_user, totals, rows = [], [], []
    for i, (pair, xname, yname, xs, ys, others) in enumerate(PAIRS):
        counts = []
        for j, side in enumerate((xs, ys, *others)):
            name = f"p{i}s{j}"
            cond = [f"table__ = '{side.table}'"] + ([f"({side.where})"] if side.where else [])
            if side.value:
                v = f"CAST({side.value} AS DOUBLE)"
                cond.append(f"{v} IS NOT NULL AND NOT isnan({v})")
                per_user += [f"sum(CASE WHEN {' AND '.join(cond)} THEN {v} END) AS {name}_s",
                             f"sum(CASE WHEN {' AND '.join(cond)} THEN {v} * {v} END) AS {name}_q",
                             f"min(CASE WHEN {' AND '.join(cond)} THEN {v} END) AS {name}_lo",
                             f"max(CASE WHEN {' AND '.join(cond)} THEN {v} END) AS {name}_hi"]
            per_user.append(f"CAST(count_if({' AND '.join(cond)}) AS DECIMAL(38,0)) AS {name}_n")
            counts.append(f"{name}_n")
        extra = " * ".join(counts[2:]) or "CAST(1 AS DECIMAL(38,0))"
        nx, ny = counts[0], counts[1]
        sx, sy = f"coalesce(p{i}s0_s, 0D)", f"coalesce(p{i}s1_s, 0D)"
        qx, qy = f"coalesce(p{i}s0_q, 0D)", f"coalesce(p{i}s1_q, 0D)"
        w_x, w_y, w_e = f"CAST({ny} * {extra} AS DOUBLE)", f"CAST({nx} * {extra} AS DOUBLE)", f"CAST({extra} AS DOUBLE)"
        totals += [f"sum({nx} * {ny} * {extra}) AS p{i}_n", f"sum({sx} * {w_x}) AS p{i}_sx",
                   f"sum({sy} * {w_y}) AS p{i}_sy", f"sum({qx} * {w_x}) AS p{i}_sxx",
                   f"sum({qy} * {w_y}) AS p{i}_syy", f"sum({sx} * {sy} * {w_e}) AS p{i}_sxy"]
        joined = f"{nx} * {ny} * {extra} > 0"
        totals += [f"{pick}(CASE WHEN {joined} THEN p{i}s{j}_{end} END) AS p{i}_{c}_{end}"
                   for j, c in enumerate("xy") for pick, end in (("min", "lo"), ("max", "hi"))]
        rows.append(f"named_struct('pair', '{pair}', 'x_column', '{xname}', 'y_column', '{yname}', "
                    f"'n', CAST(coalesce(p{i}_n, 0) AS BIGINT), 'sx', p{i}_sx, 'sy', p{i}_sy, "
                    f"'sxx', p{i}_sxx, 'syy', p{i}_syy, 'sxy', p{i}_sxy, 'x_low', p{i}_x_lo, 'x_high', p{i}_x_hi, "
                    f"'y_low', p{i}_y_lo, 'y_high', p{i}_y_hi)")
    columns = sorted({c for table in tables for c in t[table].columns if c not in ("user_id", "submitted_at")})
    parts = []
    for table in tables:
        have = set(t[table].columns)
        parts.append(t[table].selectExpr("user_id", f"'{table}' AS table__",
                                         *[c if c in have else f"NULL AS {c}" for c in columns]))
    # Column names shared by several tables (stress_level) are told apart by the table tag.
    union = reduce(DataFrame.unionByName, parts)
    summed = union.groupBy("user_id").agg(*[F.expr(e) for e in per_user]).agg(*[F.expr(e) for e in totals])
    return summed.selectExpr(f"inline(array({', '.join(rows)}))")


def pair_correlations(t: Tables) -> DataFrame:
    """Pearson correlation of each published scatter pair; NULL when n < 2 or a variance is zero."""
    return pair_moments(t).select("pair", "x_column", "y_column", "n", correlation_from_moments().alias("correlation"))


def scatter_trend_lines(t: Tables) -> DataFrame:
    """Ordinary least-squares line y = intercept + slope * x of each published scatter pair."""
    slope, intercept = trend_from_moments()
    return pair_moments(t).select("pair", "x_column", "y_column", "n", slope.alias("slope"),
                                  intercept.alias("intercept"))


# Spelling variants

@F.pandas_udf(T.StringType())
def fold_key(values: pd.Series) -> pd.Series:
    """Strip surrounding white space and apply full Unicode case folding; NULL stays NULL."""
    return values.map(lambda v: v.strip().casefold() if isinstance(v, str) else None)


def platform_preference_normalized(t: Tables) -> DataFrame:
    """Preferred-platform counts with case and surrounding white space merged.

    The raw values are counted first; the folding runs only on the distinct spellings."""
    spellings = t.digital_behavior.groupBy("social_platform_preference").agg(F.count(F.lit(1)).alias("n"))
    keyed = spellings.withColumn("platform_key", fold_key("social_platform_preference"))
    return keyed.groupBy("platform_key").agg(F.sum("n").cast("long").alias("rows"),
                                             F.count(F.lit(1)).cast("long").alias("variants"))


# Bedtime screens and usage by age

SCREEN_BANDS = ((1.0, "under 1h"), (2.0, "1-2h"), (4.0, "2-4h"))
SCREEN_TOP_BAND = "4h+"


def screen_time_band() -> Column:
    """Screen time before sleep: under 1h, 1-2h, 2-4h (upper bounds exclusive), 4h+, or unknown."""
    s = F.col("screen_time_before_sleep")
    expr = F.when(s.isNull() | F.isnan(s), F.lit("unknown"))
    for upper, label in SCREEN_BANDS:
        expr = expr.when(s < upper, F.lit(label))
    return expr.otherwise(F.lit(SCREEN_TOP_BAND))


def screen_time_sleep_profile(t: Tables) -> DataFrame:
    """Joined rows, mean sleep hours and mean stress per band of screen time before sleep, over
    digital_behavior x health_habits (every pairing), in band order."""
    joined = W.combine(W.section(t.digital_behavior, by=[screen_time_band().alias("screen_band")]),
                       W.section(t.health_habits, measures=["sleep_hours", "stress_level"]))
    order = F.when(F.col("screen_band") == "unknown", F.lit(len(SCREEN_BANDS) + 1))
    for i, (_, label) in enumerate(SCREEN_BANDS):
        order = order.when(F.col("screen_band") == label, F.lit(i))
    order = order.otherwise(F.lit(len(SCREEN_BANDS)))
    return (joined.groupBy("screen_band").agg(
        W.rows().cast("long").alias("rows"), W.mean("sleep_hours").alias("avg_sleep"),
        W.mean("stress_level").alias("avg_stress"))
        .orderBy(order).select("screen_band", "rows", "avg_sleep", "avg_stress"))


def platform_usage_by_age_band(t: Tables) -> DataFrame:
    """Logged sessions, mean minutes and distinct users per respondent age band (usage log x
    respondents, every pairing), in band order. The log is collapsed per user before the join."""
    joined = W.combine(W.section(t.social_platform_usage, measures=["estimated_time_spent"]),
                       W.section(t.respondents, by=[age_band().alias("age_group")]))
    return (joined.groupBy("age_group").agg(
        W.rows().cast("long").alias("sessions"), W.mean("estimated_time_spent").alias("avg_minutes"),
        F.count_distinct("user_id").alias("users")).orderBy("age_group"))


WORK_HOURS_BANDS = ((6.0, "under 6h"), (8.0, "6-8h"), (10.0, "8-10h"))
WORK_HOURS_TOP_BAND = "10h+"


def work_hours_band() -> Column:
    """Daily work hours: under 6h, 6-8h, 8-10h (upper bounds exclusive), 10h+, or unknown."""
    h = F.col("work_hours_per_day")
    expr = F.when(h.isNull() | F.isnan(h), F.lit("unknown"))
    for upper, label in WORK_HOURS_BANDS:
        expr = expr.when(h < upper, F.lit(label))
    return expr.otherwise(F.lit(WORK_HOURS_TOP_BAND))


def burnout_by_work_hours_band(t: Tables) -> DataFrame:
    """Rows, mean monthly burnout days and mean stress (health_habits) per band of daily work
    hours, over work_routine x health_habits (every pairing), in band order."""
    joined = W.combine(
        W.section(t.work_routine, by=[work_hours_band().alias("hours_band")],
                  measures=["days_feeling_burnout_per_month"]),
        W.section(t.health_habits, measures=["stress_level"]))
    order = F.when(F.col("hours_band") == "unknown", F.lit(len(WORK_HOURS_BANDS) + 1))
    for i, (_, label) in enumerate(WORK_HOURS_BANDS):
        order = order.when(F.col("hours_band") == label, F.lit(i))
    order = order.otherwise(F.lit(len(WORK_HOURS_BANDS)))
    return (joined.groupBy("hours_band").agg(
        W.rows().cast("long").alias("rows"), W.mean("days_feeling_burnout_per_month").alias("avg_burnout_days"),
        W.mean("stress_level").alias("avg_stress"))
        .orderBy(order).select("hours_band", "rows", "avg_burnout_days", "avg_stress"))


def focus_app_adoption_by_job(t: Tables) -> DataFrame:
    """Joined rows and the percentage of them using focus apps and wellbeing apps (flag equal to 1;
    NULL and other flags count as not using), per job type as stored, over respondents x
    digital_wellbeing (every pairing)."""
    joined = W.combine(
        W.section(t.respondents, by=["job_type"]),
        W.section(t.digital_wellbeing, measures={
            "focus": F.when(F.col("uses_focus_apps") == 1, F.lit(100.0)).otherwise(F.lit(0.0)),
            "wellbeing": F.when(F.col("uses_wellbeing_apps") == 1, F.lit(100.0)).otherwise(F.lit(0.0))}))
    return joined.groupBy("job_type").agg(
        W.rows().cast("long").alias("rows"), W.mean("focus").alias("focus_app_rate"),
        W.mean("wellbeing").alias("wellbeing_app_rate"))
