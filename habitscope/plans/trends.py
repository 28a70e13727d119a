"""Figures that the dashboards announce: monthly trends, key findings and breakdowns over joined tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitscope.functions import weighted as W
from habitscope.functions.expressions import is_number, rate, utc_day
from habitscope.operators.stats import trend_from_moments
from habitscope.sources.tables import Tables


def kpi_monthly_trend(t: Tables) -> DataFrame:
    """The strategic and operational headline figures per UTC month of submission, each over its own
    table, with the change against the calendar month before. Months without rows are left out, and a
    figure after such a gap has no change."""
    figures = {
        "digital_behavior": {"avg_social_media_time": F.avg("daily_social_media_time"), "avg_notifications": F.avg("number_of_notifications"),
                             "avg_weekly_offline": F.avg("weekly_offline_hours")},
        "productivity": {"avg_productivity": F.avg("perceived_productivity_score"), "avg_satisfaction": F.avg("job_satisfaction_score")},
        "health_habits": {"avg_stress": F.avg("stress_level")},
        "digital_wellbeing": {"focus_app_usage_rate": rate(F.col("uses_focus_apps") == 1)},
        "work_routine": {"avg_burnout_days": F.avg("days_feeling_burnout_per_month")},
    }
    month, parts = F.trunc(utc_day("submitted_at"), "month").alias("month"), []
    for table, own in figures.items():
        sums = t[table].groupBy(month).agg(F.count(F.lit(1)).alias("rows"), *[value.alias(name) for name, value in own.items()])
        stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in own]))
        parts.append(sums.select("month", "rows", stacked.alias("m")).select("month", "m.metric", "rows", "m.value"))
    before = Window.partitionBy("metric").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    change = F.when(follows, F.col("value") - F.lag("value").over(before))
    return reduce(DataFrame.unionByName, parts).withColumn("change", change)


BAND_MINUTES = 15
BAND_SHARE = 0.01  # least share of the rows in a band that can be the best


def _gain(one: Column, other: Column) -> Column:
    """By how many percent ``one`` exceeds ``other``."""
    return F.try_divide((one - other) * F.lit(100.0), other)


def key_findings_report(t: Tables) -> DataFrame:
    """Three findings over every pairing of two tables' rows that have both numbers: by how many percent
    breaks raise productivity, how stress changes when notifications are halved (read off the
    least-squares line), and from how many daily minutes of social media productivity is highest. The
    pairings are counted, never formed."""
    score = W.section(t.productivity, measures=["actual_productivity_score"], where=is_number("actual_productivity_score"))

    breaks = F.col("breaks_during_work")
    taken = F.when(breaks >= 1, "some").when(breaks == 0, "none").alias("taken")
    joined = W.combine(W.section(t.work_routine, by=[taken], where=breaks.isNotNull()), score)
    total = lambda which, part: F.sum(F.when(F.col("taken") == which, F.col(f"actual_productivity_score__{part}")))
    mean = lambda which: F.try_divide(total(which, "sum"), total(which, "n").cast("double"))
    gain = joined.agg(F.lit("break_productivity_gain").alias("finding"), _gain(mean("some"), mean("none")).alias("value"), W.rows().alias("rows"))

    joined = W.combine(W.section(t.digital_behavior, by=[F.col("number_of_notifications").cast("double").alias("x")], where=F.col("number_of_notifications").isNotNull()),
                       W.section(t.health_habits, measures={"y": "stress_level"}, where=is_number("stress_level")))
    x, n = F.col("x"), F.col(W.ROWS).cast("double")
    line = joined.agg(W.rows().alias("n"), F.sum(x * n).alias("sx"), F.sum(x * x * n).alias("sxx"), F.sum("y__sum").alias("sy"), F.sum(x * F.col("y__sum")).alias("sxy"),
                      F.min("x").alias("x_low"), F.max("x").alias("x_high"))
    slope, _ = trend_from_moments()
    halved = line.select(F.lit("halved_notifications_stress").alias("finding"), F.try_divide(slope * F.col("sx") * F.lit(-50.0), F.col("sy")).alias("value"), F.col("n").alias("rows"))

    # Hours times whole bands in an hour: no rounding moves an exact limit into another band.
    band = F.floor(F.col("daily_social_media_time") * (60 // BAND_MINUTES)).alias("band")
    joined = W.combine(W.section(t.digital_behavior, by=[band], where=is_number("daily_social_media_time")), score)
    bands = joined.groupBy("band").agg(W.mean("actual_productivity_score").alias("mean"), W.rows().alias("rows"))
    all_rows = bands.agg(F.sum("rows").alias("all"))
    fitting = (F.col("band") >= 0) & (F.col("rows") >= F.col("all") * F.lit(BAND_SHARE))
    best = F.min(F.when(fitting, F.struct((-F.col("mean")).alias("order"), "band")))["band"] * F.lit(float(BAND_MINUTES))
    minutes = bands.crossJoin(all_rows).agg(F.lit("best_social_minutes").alias("finding"), best.alias("value"), F.sum("rows").alias("rows"))

    found = reduce(DataFrame.unionByName, [gain, halved, minutes])
    return found.select("finding", "value", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def stress_by_break_frequency(t: Tables) -> DataFrame:
    """Joined rows, mean stress and mean actual productivity per number of daily breaks, over the pairings
    in which all three are answered."""
    has = lambda column: F.col(column).isNotNull()
    joined = W.combine(W.section(t.work_routine, by=["breaks_during_work"], where=has("breaks_during_work")),
                       W.section(t.health_habits, measures=["stress_level"], where=has("stress_level")),
                       W.section(t.productivity, measures=["actual_productivity_score"], where=has("actual_productivity_score")))
    return joined.groupBy(F.col("breaks_during_work").alias("breaks_per_day")).agg(
        W.rows().cast("long").alias("count"), W.mean("stress_level").alias("avg_stress"), W.mean("actual_productivity_score").alias("avg_productivity"))


def gender_platform_preference(t: Tables) -> DataFrame:
    """Joined rows of respondents and their digital behaviour per gender and preferred platform, both as stored."""
    joined = W.combine(W.section(t.respondents, by=["gender"]), W.section(t.digital_behavior, by=["social_platform_preference"]))
    return joined.groupBy("gender", "social_platform_preference").agg(W.rows().cast("long").alias("count"))
