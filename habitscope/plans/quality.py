"""Data-quality reports: coverage, duplicates, value audits and approximate respondent counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitscope.sources.schema import MEASURES, RESPONDENT_TABLES, SECTION_TABLES
from habitscope.sources.tables import Tables

COVERAGE_TABLES = SECTION_TABLES + ("social_platform_usage",)

# Valid inclusive ranges of each measured column: (low, high), None meaning unbounded.
VALID_RANGES: dict[str, dict[str, tuple[float | None, float | None]]] = {
    "respondents": {"age": (0, 120)},
    "digital_behavior": {
        "daily_social_media_time": (0, 24),
        "number_of_notifications": (0, None),
        "screen_time_before_sleep": (0, 24),
        "weekly_offline_hours": (0, 168),
    },
    "productivity": {
        "perceived_productivity_score": (0, 10),
        "actual_productivity_score": (0, 10),
        "job_satisfaction_score": (0, 10),
        "productivity_score": (0, 10),
        "focus_score": (0, 10),
    },
    "health_habits": {"stress_level": (1, 10), "sleep_hours": (0, 24)},
    "work_routine": {
        "days_feeling_burnout_per_month": (0, 31),
        "breaks_during_work": (0, None),
        "work_hours_per_day": (0, 24),
        "stress_level": (1, 10),
    },
    "digital_wellbeing": {"uses_focus_apps": (0, 1), "uses_wellbeing_apps": (0, 1)},
    "social_platform_usage": {"estimated_time_spent": (0, 1440)},
}


def invalid(column: str, low: float | None, high: float | None) -> Column:
    """True for a non-NULL value outside ``[low, high]``; NaN is always invalid."""
    c = F.col(column).cast("double")
    bad = F.isnan(c)
    if low is not None:
        bad = bad | (c < low)
    if high is not None:
        bad = bad | (c > high)
    return c.isNotNull() & bad


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def respondent_coverage_report(t: Tables) -> DataFrame:
    """Per table: rows, distinct respondents, those without a respondents row (orphans), and
    respondents with no row in the table.

    All seven tables are unioned as (user_id, table) and reduced in one aggregation by user_id
    (combined map-side) to each user's row count per table; a global aggregate then counts users
    present, orphaned and missing per table. One shuffle for the whole report; NULL user_id rows
    count in rows only."""
    names = COVERAGE_TABLES + ("respondents",)
    union = _union([t[name].select("user_id", F.lit(name).alias("table__")) for name in names])
    per_user = union.groupBy("user_id").agg(*[F.count_if(F.col("table__") == n).alias(n) for n in names])
    known = F.col("user_id").isNotNull()
    has_profile = F.col("respondents") > 0
    summary = per_user.agg(*[agg for n in COVERAGE_TABLES for agg in (
        F.sum(n).alias(f"{n}__rows"),
        F.count_if(known & (F.col(n) > 0)).alias(f"{n}__users"),
        F.count_if(known & (F.col(n) > 0) & ~has_profile).alias(f"{n}__orphans"),
        F.count_if(known & has_profile & (F.col(n) == 0)).alias(f"{n}__missing"))])
    rows = F.explode(F.array(*[F.struct(
        F.lit(n).alias("table_name"),
        F.coalesce(F.col(f"{n}__rows"), F.lit(0)).cast("long").alias("rows"),
        F.col(f"{n}__users").cast("long").alias("distinct_users"),
        F.col(f"{n}__orphans").cast("long").alias("orphan_users"),
        F.col(f"{n}__missing").cast("long").alias("missing_users")) for n in COVERAGE_TABLES])).alias("r")
    return summary.select(rows).select("r.*")


def duplicate_submission_report(t: Tables) -> DataFrame:
    """Per respondent table: rows, rows after collapsing exact repeats (NULL equal to NULL, NaN to
    NaN), the repeats, and respondents with two or more distinct submission times."""
    parts = []
    for name in RESPONDENT_TABLES:
        df = t[name]
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies__"))
        per_user = distinct.groupBy("user_id").agg(
            F.sum("copies__").alias("rows__"), F.count(F.lit(1)).alias("distinct__"),
            F.count_distinct("submitted_at").alias("times__"))
        total = per_user.agg(
            F.coalesce(F.sum("rows__"), F.lit(0)).alias("rows"), F.coalesce(F.sum("distinct__"), F.lit(0)).alias("distinct_rows"),
            F.count_if(F.col("times__") >= 2).alias("resubmitting_users"))
        parts.append(total.select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "resubmitting_users"))
    return _union(parts)


def audit_counts(t: Tables) -> DataFrame:
    """Per measured column: rows, NULLs and invalid values (outside the valid range, or NaN), and
    for social_platform_usage.platform_id the ids with no platforms row. One pass per table."""
    parts = []
    for name, ranges in VALID_RANGES.items():
        df = t[name]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for col, (lo, hi) in ranges.items():
            aggs += [F.count_if(F.col(col).isNull()).alias(f"{col}__null"),
                     F.count_if(invalid(col, lo, hi)).alias(f"{col}__bad")]
        counts = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.col(f"{col}__null").alias("null_count"),
                     F.col(f"{col}__bad").alias("invalid_count")) for col in ranges])).alias("s")
        parts.append(counts.select(F.lit(name).alias("table_name"), "rows", stacked)
                     .select("table_name", F.col("s.column_name"), "rows", "s.null_count", "s.invalid_count"))
    # Unknown platform ids: aggregate the log per id first, then join the small dimension.
    per_id = t.social_platform_usage.groupBy("platform_id").agg(F.count(F.lit(1)).alias("n"))
    known = t.platforms.select("platform_id").distinct().withColumn("known__", F.lit(True))
    ids = per_id.join(known, "platform_id", "left").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("platform_id").isNull(), F.col("n")).otherwise(F.lit(0))).alias("null_count"),
        F.sum(F.when(F.col("platform_id").isNotNull() & F.col("known__").isNull(), F.col("n"))
              .otherwise(F.lit(0))).alias("invalid_count"))
    parts.append(ids.select(F.lit("social_platform_usage").alias("table_name"), F.lit("platform_id").alias("column_name"),
                            F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
                            F.coalesce(F.col("null_count"), F.lit(0)).alias("null_count"),
                            F.coalesce(F.col("invalid_count"), F.lit(0)).alias("invalid_count")))
    return _union(parts).select("table_name", "column_name", F.col("rows").cast("long"),
                                F.col("null_count").cast("long"), F.col("invalid_count").cast("long"))


def quarantine_rows(t: Tables, name: str) -> DataFrame:
    """Rows of one table holding at least one invalid value, with the offending column names."""
    df = t[name]
    reasons = [F.when(invalid(col, lo, hi), F.lit(col)) for col, (lo, hi) in VALID_RANGES[name].items()]
    if name == "social_platform_usage":
        known = t.platforms.select("platform_id").distinct().withColumn("known__", F.lit(True))
        df = df.join(known, "platform_id", "left")
        reasons.append(F.when(F.col("known__").isNull(), F.lit("platform_id")))
    flagged = df.withColumn("invalid_columns", F.filter(F.array(*reasons), lambda x: x.isNotNull()))
    return flagged.where(F.size("invalid_columns") > 0).select(*t[name].columns, "invalid_columns")


def respondent_count_approx(t: Tables, lg_k: int = 16) -> DataFrame:
    """Approximate distinct respondents per respondent table from HyperLogLog sketches with 2^lg_k
    buckets (relative standard error about 1.04 / 2^(lg_k/2), 0.4% at the default). The sketches
    merge across tasks, so no id set is ever shuffled, and they can be stored and unioned later."""
    return _union([t[name].agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("long").alias("users"))
                   .select(F.lit(name).alias("table_name"), "users") for name in RESPONDENT_TABLES])


def resubmission_drift(t: Tables) -> DataFrame:
    """Per respondent table and numeric measure: among respondents with two or more distinct
    submission times, how many have the measure on both their first and latest submission, and the
    mean change from first to latest. First and latest rows are min and max structs per user, so a
    respondent with many resubmissions is reduced map-side."""
    parts = []
    for name in RESPONDENT_TABLES:
        measures = MEASURES[name]
        row = F.struct("submitted_at", *measures)
        per_user = t[name].groupBy("user_id").agg(F.min(row).alias("first"), F.max(row).alias("last"))
        per_user = per_user.where(F.col("first.submitted_at") < F.col("last.submitted_at"))
        aggs = []
        for m in measures:
            change = F.col(f"last.{m}").cast("double") - F.col(f"first.{m}").cast("double")
            aggs += [F.count(change).alias(f"{m}__n"), F.avg(change).alias(f"{m}__d")]
        summary = per_user.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(m).alias("column_name"), F.col(f"{m}__n").alias("users"),
                     F.col(f"{m}__d").alias("mean_change")) for m in measures])).alias("s")
        parts.append(summary.select(F.lit(name).alias("table_name"), stacked).select("table_name", "s.*"))
    return _union(parts)
