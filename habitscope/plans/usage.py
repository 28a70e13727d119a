"""Analyses of the platform-usage session log, the largest table.

The log is aggregated per ``platform_id`` (or per user) before it meets any other table, so the
joins run on a few rows per key and the hot platform never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitscope.functions import weighted as W
from habitscope.sources.tables import Tables

MINUTES = "estimated_time_spent"


def platform_usage_distribution(t: Tables) -> DataFrame:
    """Per platform name: sessions, total minutes and exact interpolated quartiles of minutes.

    The log is collapsed to (platform_id, minutes, rows) map-side; the quartiles are weighted
    ``percentile`` aggregates over that histogram."""
    hist = t.social_platform_usage.groupBy("platform_id", MINUTES).agg(F.count(F.lit(1)).alias("w__"))
    named = hist.join(t.platforms, "platform_id")
    q = F.percentile(F.col(MINUTES), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                     F.when(F.col(MINUTES).isNotNull(), F.col("w__")).otherwise(F.lit(0)))
    return named.groupBy(F.col("name").alias("platform")).agg(
        F.sum("w__").cast("long").alias("sessions"),
        F.sum(F.col(MINUTES) * F.col("w__")).alias("total_minutes"),
        q.alias("q__"),
    ).select("platform", "sessions", "total_minutes", F.col("q__")[0].alias("p25"), F.col("q__")[1].alias("median"),
             F.col("q__")[2].alias("p75"))


def platform_usage_percentiles_approx(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of session minutes per platform id (known or
    not), from mergeable quantile sketches; rank error at most sessions / ``accuracy``."""
    q = F.percentile_approx(MINUTES, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return t.social_platform_usage.groupBy("platform_id").agg(
        F.count(MINUTES).alias("sessions"), q.alias("q__")
    ).select("platform_id", "sessions", F.col("q__")[0].alias("p50"), F.col("q__")[1].alias("p90"),
             F.col("q__")[2].alias("p99"))


def platform_reach_approx(t: Tables, lg_k: int = 14) -> DataFrame:
    """Sessions per platform id and an approximate count of distinct respondents, from a mergeable
    HyperLogLog sketch per platform (relative standard error about 0.8% at the default)."""
    return t.social_platform_usage.groupBy("platform_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)), F.lit(0)).cast("long").alias("users"))


def top_platforms_by_minutes(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` platform names with the most total logged minutes (ties by name, NULL totals last)."""
    per_id = t.social_platform_usage.groupBy("platform_id").agg(
        F.sum(MINUTES).alias("m"), F.count(F.lit(1)).alias("n"))
    per_name = per_id.join(t.platforms, "platform_id").groupBy(F.col("name").alias("platform")).agg(
        F.sum("m").alias("total_minutes"), F.sum("n").cast("long").alias("sessions"))
    order = [F.col("total_minutes").desc_nulls_last(), F.col("platform").asc()]
    top = per_name.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "platform", "total_minutes",
                      "sessions").orderBy("rank")


def distinct_sessions(t: Tables) -> DataFrame:
    """The log with re-delivered rows (same usage_id, identical) counted once."""
    return t.social_platform_usage.dropDuplicates(["usage_id"])


def user_usage_rollup(t: Tables) -> DataFrame:
    """Per respondent in the log: sessions, platforms used, total minutes and first and last session."""
    return distinct_sessions(t).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("platform_id").alias("platforms_used"),
        F.sum(MINUTES).alias("total_minutes"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def platform_usage_by_job_type(t: Tables) -> DataFrame:
    """Logged sessions, mean minutes and distinct users per respondent job type (log x respondents,
    every pairing). The log is collapsed per user before the join."""
    joined = W.combine(W.section(t.social_platform_usage, measures=[MINUTES]),
                       W.section(t.respondents, by=["job_type"]))
    return joined.groupBy("job_type").agg(
        W.rows().cast("long").alias("sessions"), W.mean(MINUTES).alias("avg_minutes"),
        F.count_distinct("user_id").alias("users"))


def late_usage_rows(t: Tables, hours: float = 24.0) -> DataFrame:
    """Sessions that arrived more than ``hours`` after they happened, each usage_id once."""
    delay = (F.unix_micros("received_at") - F.unix_micros("recorded_at")) / F.lit(3_600_000_000.0)
    late = t.social_platform_usage.select("usage_id", "platform_id", "recorded_at", "received_at",
                                          delay.alias("delay_hours")).where(F.col("delay_hours") > hours)
    return late.dropDuplicates(["usage_id"])


def platform_usage_weekday_profile(t: Tables) -> DataFrame:
    """Sessions and mean minutes per platform name and UTC weekday of recorded_at (1 = Monday),
    every logged row counted. The log is reduced per (platform_id, weekday) before the names join."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("recorded_at") / F.lit(86_400_000_000)).cast("int"))
    weekday = ((F.dayofweek(day) + F.lit(5)) % F.lit(7) + F.lit(1)).alias("weekday")
    per_id = t.social_platform_usage.groupBy("platform_id", weekday).agg(
        F.count(F.lit(1)).alias("n"), F.sum(MINUTES).alias("s"), F.count(MINUTES).alias("c"))
    return (per_id.join(t.platforms, "platform_id").groupBy(F.col("name").alias("platform"), "weekday")
            .agg(F.sum("n").cast("long").alias("sessions"),
                 F.try_divide(F.sum("s"), F.sum("c").cast("double")).alias("avg_minutes"))
            .orderBy("platform", "weekday"))


def late_arrival_profile(t: Tables, hours: float = 24.0) -> DataFrame:
    """Per platform name and UTC weekday of recorded_at (1 = Monday): logged rows, rows that arrived
    more than ``hours`` after they happened, and their percentage; every logged row counted, to size
    the lateness a streaming job must wait for. Reduced per (platform_id, weekday) first."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("recorded_at") / F.lit(86_400_000_000)).cast("int"))
    weekday = ((F.dayofweek(day) + F.lit(5)) % F.lit(7) + F.lit(1)).alias("weekday")
    late = (F.unix_micros("received_at") - F.unix_micros("recorded_at")) > F.lit(int(hours * 3_600_000_000))
    per_id = t.social_platform_usage.groupBy("platform_id", weekday).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"))
    return (per_id.join(t.platforms, "platform_id").groupBy(F.col("name").alias("platform"), "weekday")
            .agg(F.sum("n").cast("long").alias("sessions"), F.sum("late").cast("long").alias("late_sessions"))
            .withColumn("late_share", F.col("late_sessions") * F.lit(100.0) / F.col("sessions"))
            .orderBy("platform", "weekday"))
