"""Current respondent state: each respondent's latest submission per questionnaire section.

"Latest" is the row with the greatest ``submitted_at``; rows equal in ``user_id`` and
``submitted_at`` are copies. It is computed as ``max(struct(submitted_at, ...))`` per user: an
ordinary aggregate with map-side partial aggregation, so a respondent with a huge number of
resubmissions is reduced in every task before the shuffle, and no window sorts a user's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscope.sources import sinks
from habitscope.sources.schema import RESPONDENT_TABLES, SCHEMAS
from habitscope.sources.tables import Tables

KEY, ORDER = "user_id", "submitted_at"


def latest_rows(df: DataFrame, key: str = KEY, order: str = ORDER) -> DataFrame:
    """One row per ``key``: its row with the greatest ``order``, columns in the input order."""
    others = [c for c in df.columns if c not in (key, order)]
    latest = df.groupBy(key).agg(F.max(F.struct(order, *others)).alias("r__"))
    return latest.select(key, *[F.col(f"r__.{c}").alias(c) for c in [order, *others]]).select(*df.columns)


def _merged_rows(spark: SparkSession, root: str, name: str, versions: list[str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(*[f"{root.rstrip('/')}/{v}" for v in versions])


def merge_rows(incoming: DataFrame, root: str, name: str) -> None:
    """Merge rows of the table ``name`` into its current table at ``root``. Only each user's latest
    incoming row is written, and only if it is new. To tell, a merge reads the keys (not the rows) of the
    merges before it, so run ``compact`` now and then. Idempotent, and independent of batch order and split, because "latest" is a max."""
    spark = incoming.sparkSession
    known = _merged_rows(spark, root, name, sinks.open_versions(spark, root)).select(KEY, ORDER)
    sinks.publish(latest_rows(incoming).join(known, [KEY, ORDER], "left_anti").select(*SCHEMAS[name].names), root)


def current_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current table at ``root``: each user's latest row of all merges."""
    return latest_rows(_merged_rows(spark, root, name, sinks.open_versions(spark, root)))


def compact(spark: SparkSession, root: str, name: str) -> None:
    """Put the merges of a current table together in one version, so that later reads open fewer files.
    Merges that run meanwhile are kept. A stop halfway leaves the table as it was."""
    merges = sinks.open_versions(spark, root)
    sinks.publish(latest_rows(_merged_rows(spark, root, name, merges)), root)
    sinks.replace(spark, root, merges)


def merge_tables(t: Tables, root: str, names=RESPONDENT_TABLES) -> dict[str, str]:
    """Merge each table's rows into its current table; returns the folder of each, ``root/<name>``. A
    rerun after a stop redoes only uncommitted work, and merging rows already merged changes nothing."""
    from concurrent.futures import ThreadPoolExecutor

    def merge(name: str) -> str:
        target = f"{root.rstrip('/')}/{name}"
        merge_rows(t[name], target, name)
        return target

    for name in names:
        t[name]  # open the inputs before the threads share them
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(names, pool.map(merge, names)))


# Output column of each table's measures in the wide profile (renamed where names clash).
WIDE_COLUMNS = {
    "respondents": {"age": "age", "gender": "gender", "job_type": "job_type"},
    "digital_behavior": {c: c for c in ("daily_social_media_time", "social_platform_preference",
                                        "number_of_notifications", "screen_time_before_sleep", "weekly_offline_hours")},
    "productivity": {c: c for c in ("perceived_productivity_score", "actual_productivity_score",
                                    "job_satisfaction_score")},
    "health_habits": {"stress_level": "stress_level", "sleep_hours": "sleep_hours"},
    "work_routine": {"days_feeling_burnout_per_month": "days_feeling_burnout_per_month",
                     "breaks_during_work": "breaks_during_work", "work_hours_per_day": "work_hours_per_day",
                     "stress_level": "work_stress_level"},
    "digital_wellbeing": {"uses_focus_apps": "uses_focus_apps", "uses_wellbeing_apps": "uses_wellbeing_apps"},
}


def respondent_wide_profile(t: Tables) -> DataFrame:
    """One row per user_id found in any respondent table, orphans included: the latest answer of
    each section side by side, NULL where the user has no row in a section.

    All six tables are unioned into one frame with one struct column per section, and a single
    aggregation takes the max struct (the latest row) of every section at once: one shuffle."""
    structs = {}
    for name, cols in WIDE_COLUMNS.items():
        structs[name] = F.struct(F.col(ORDER), *[F.col(src).alias(dst) for src, dst in cols.items()])
    types = {name: t[name].select(s.alias("s")).schema["s"].dataType for name, s in structs.items()}
    parts = [
        t[name].select(KEY, *[(structs[n] if n == name else F.lit(None).cast(types[n])).alias(n) for n in WIDE_COLUMNS])
        for name in WIDE_COLUMNS
    ]
    latest = reduce(DataFrame.unionByName, parts).groupBy(KEY).agg(*[F.max(n).alias(n) for n in WIDE_COLUMNS])
    columns = [F.col(KEY), F.col("respondents").isNotNull().alias("has_profile")]
    for name, cols in WIDE_COLUMNS.items():
        columns += [F.col(f"{name}.{dst}").alias(dst) for dst in cols.values()]
    return latest.select(*columns)
