"""Analyses of the clean usage log, in which each session occurs once (see
``habitscope.streaming.jobs.usage_log_incremental_load``), against the survey's answers.

A respondent may have logged a large part of all sessions. So sessions are added up by day before
they meet anything else, and where their order matters, a respondent's days are worked on apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitscope.functions.expressions import clean_label, utc_day
from habitscope.plans.profiles import latest_rows
from habitscope.session import tasks_for

MINUTES = "estimated_time_spent"
DAY = 86_400_000_000  # microseconds


def _day(micros: Column) -> Column:
    return F.floor(micros / F.lit(DAY)).cast("long")


def stated_vs_logged_usage(behavior: DataFrame, log: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per respondent with both: the social media time and favourite platform of their latest answer, beside
    the logged hours per active day and the platform with the most logged minutes. Platform ids with one
    name are pooled; minutes that agree to a thousandth tie, and the first name wins."""
    minutes = F.sum(F.coalesce(MINUTES, F.lit(0.0)))
    days = log.where(F.col("user_id").isNotNull()).groupBy("user_id", "platform_id", utc_day("recorded_at").alias("day")).agg(minutes.alias("minutes"))
    per_user = days.groupBy("user_id").agg((F.sum("minutes") / F.lit(60.0) / F.count_distinct("day")).alias("logged_hours"))
    named = days.join(platforms.select("platform_id", "name").distinct(), "platform_id").groupBy("user_id", "name").agg(F.sum("minutes").alias("minutes"))
    favourite = named.groupBy("user_id").agg(F.min(F.struct((-F.round("minutes", 3)).alias("order"), "name"))["name"].alias("logged_platform"))
    stated = latest_rows(behavior).select("user_id", F.col("daily_social_media_time").alias("stated_hours"), F.col("social_platform_preference").alias("stated_platform"))
    return stated.join(per_user, "user_id").join(favourite, "user_id").select(
        "user_id", "stated_hours", "logged_hours", "stated_platform", "logged_platform", (clean_label("stated_platform") == clean_label("logged_platform")).alias("same_platform"))


def usage_before(submissions: DataFrame, log: DataFrame, days: int = 7) -> DataFrame:
    """Per ``user_id`` and ``submitted_at``: ``sessions``, ``minutes`` and ``platforms`` logged in the ``days``
    times 24 hours before. Submissions without any session are missing.

    The days that lie wholly in between are added up once per respondent. Of the first and the last day
    only a part counts: running sums over a day's sessions give it to all submissions whose time falls
    there. So sessions and submissions never meet one by one."""
    at = F.unix_micros("submitted_at")
    asked = submissions.select("user_id", "submitted_at").distinct()
    used = log.where(F.col("user_id").isNotNull()).select("user_id", F.unix_micros("recorded_at").alias("at"), F.col(MINUTES).alias("minutes"), "platform_id")
    used = used.withColumn("day", _day(F.col("at")))

    per_day = used.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("sessions"), F.sum("minutes").alias("minutes"), F.collect_set("platform_id").alias("ids"))
    inner = F.explode(F.sequence(_day(at) - (days - 1), _day(at) - 1)) if days > 1 else F.explode(F.array().cast("array<long>"))
    whole = asked.select("*", inner.alias("day")).join(per_day, ["user_id", "day"]).drop("day")

    mark = lambda time, last: asked.select("user_id", time.alias("at"), "submitted_at", F.lit(last).alias("last")).withColumn("day", _day(F.col("at")))
    marks = mark(at - days * DAY, False).unionByName(mark(at, True))
    near = used.join(marks.select("user_id", "day").distinct(), ["user_id", "day"], "left_semi")
    rows = near.withColumn("session", F.lit(True)).unionByName(marks.withColumn("session", F.lit(False)), allowMissingColumns=True)
    one_day = Window.partitionBy("user_id", "day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A session at the very time of a mark lies behind it: outside the week at its end, inside at its start.
    earlier, later = one_day.orderBy("at", "session"), one_day.orderBy(F.desc("at"), F.desc("session"))
    sums = {"sessions": F.count_if("session"), "minutes": F.sum("minutes"), "ids": F.collect_set("platform_id")}
    parts = rows.select("*", *[total.over(w).alias(f"{name}_{side}") for side, w in (("earlier", earlier), ("later", later)) for name, total in sums.items()])
    parts = parts.where(~F.col("session")).select("user_id", "submitted_at", *[F.when(F.col("last"), F.col(f"{name}_earlier")).otherwise(F.col(f"{name}_later")).alias(name) for name in sums])

    return whole.unionByName(parts).groupBy("user_id", "submitted_at").agg(
        F.sum("sessions").alias("sessions"), F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("minutes"),
        F.size(F.array_distinct(F.flatten(F.collect_list("ids")))).cast("long").alias("platforms"))


def usage_week_before_survey(health: DataFrame, log: DataFrame) -> DataFrame:
    """Each health answer, resubmissions too, beside the respondent's logged use in the week before it."""
    answers = health.dropDuplicates(["user_id", "submitted_at"])
    zero = {"sessions": 0, "minutes": 0.0, "platforms": 0}
    return answers.join(usage_before(answers, log), ["user_id", "submitted_at"], "left").fillna(zero).select(
        "user_id", "submitted_at", "stress_level", "sleep_hours", *zero)


def usage_sittings(log: DataFrame, pause_minutes: float = 30.0) -> DataFrame:
    """Uninterrupted sittings per respondent: sessions that start at most ``pause_minutes`` after all earlier
    ones have ended. ``minutes`` is the time that at least one session covers.

    Overlapping sessions are first merged within each day, so what remains to be ordered per respondent is
    a few stretches a day, however many sessions there were."""
    start = F.unix_micros("recorded_at")
    length = F.round(F.coalesce(MINUTES, F.lit(0.0)) * F.lit(60_000_000.0)).cast("long")
    spans = log.where(F.col("user_id").isNotNull()).select("user_id", start.alias("start"), (start + length).alias("end"), F.lit(1).cast("long").alias("sessions"), F.array("platform_id").alias("ids"))

    tasks = tasks_for(log.count())

    def merged(df: DataFrame, by: list, pause: int) -> DataFrame:
        df = df.repartition(tasks, *by)
        order = Window.partitionBy(*by).orderBy("start", "end")
        reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        df = df.withColumn("reached", reached)
        df = df.withColumn("number", F.count_if(F.col("reached").isNull() | (F.col("start") > F.col("reached") + pause)).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        added = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce("reached", "start")))
        return df.groupBy(*by, "number").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("sessions").alias("sessions"),
                                             F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids"), F.sum(added).alias("covered")).drop("number")

    stretches = merged(spans.withColumn("day", _day(F.col("start"))), ["user_id", "day"], 0).drop("day", "covered")
    found = merged(stretches, ["user_id"], int(pause_minutes * 60_000_000))
    return found.select("user_id", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"), "sessions",
                        F.size("ids").cast("long").alias("platforms"), (F.col("covered") / F.lit(60_000_000.0)).alias("minutes"))


SPANS = {"active_day": 1, "active_week": 7, "active_month": 28}


def active_respondents_daily(log: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per date and platform name (NULL for all together): sessions, and how many respondents were active on
    that date, in the 7 and in the 28 dates that end with it; dates without use included.

    A respondent counts from an active date until the span has passed or they are active again. How many
    dates lie before the next active one is counted per date, and the few different cases are then added up
    along the dates, so nobody is counted on every date of a span."""
    names = platforms.select("platform_id", F.col("name").alias("platform")).distinct()
    used = log.where(F.col("user_id").isNotNull()).select("user_id", "platform_id", _day(F.unix_micros("recorded_at")).alias("day"))
    tasks = tasks_for(log.count())
    days = used.repartition(tasks, "user_id", "platform_id", "day").groupBy("user_id", "platform_id", "day").agg(F.count(F.lit(1)).alias("sessions"))
    together = F.lit(None).cast("string").alias("platform")
    active = days.join(names, "platform_id").select("user_id", "platform", "day", "sessions").unionByName(days.select("user_id", together, "day", "sessions"))
    active = active.repartition(2 * tasks, "user_id", "platform")
    # Several rows of one date, from ids with one name, do no harm: all but the last are followed after 0 dates.
    longest = F.lit(max(SPANS.values())).cast("long")
    again = F.lead("day").over(Window.partitionBy("user_id", "platform").orderBy("day"))
    gaps = active.withColumn("gap", F.least(F.coalesce(again - F.col("day"), longest), longest))
    gaps = gaps.groupBy("platform", "day", "gap").agg(F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("n"))

    zero = F.lit(0).cast("long")
    change = lambda day, sessions, by: F.struct(day.alias("day"), sessions.alias("sessions"), *[by.get(name, zero).alias(name) for name in SPANS])
    changes = [change(F.col("day"), F.col("sessions"), dict.fromkeys(SPANS, F.col("n")))]
    changes += [change(F.col("day") + F.least("gap", F.lit(span).cast("long")), zero, {name: -F.col("n")}) for name, span in SPANS.items()]
    changes = gaps.select("platform", F.explode(F.array(*changes)).alias("c")).select("platform", "c.*", F.lit(False).alias("listed"))

    found = used.groupBy("platform_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    dates = found.agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first is not null")
    grid = found.join(names, "platform_id").select("platform").unionByName(found.select(together)).distinct().crossJoin(dates)
    grid = grid.select("platform", F.explode(F.sequence("first", "last")).alias("day"), *[zero.alias(c) for c in ("sessions", *SPANS)], F.lit(True).alias("listed"))
    filled = changes.unionByName(grid).groupBy("platform", "day").agg(*[F.sum(c).alias(c) for c in ("sessions", *SPANS)], F.bool_or("listed").alias("listed")).where("listed")
    so_far = Window.partitionBy("platform").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "platform", "sessions", *[F.sum(c).over(so_far).alias(c) for c in SPANS])
