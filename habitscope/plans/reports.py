"""Batch jobs that compute and write every dataset of a dashboard, and the snapshot refresh that
precomputes all endpoint responses so pages read files instead of querying.

Each dataset is written as JSON records (one object per row, every key present, NULL as null) to
its own folder inside a new version folder of the output, committed once every dataset is written,
so a rerun after a stop leaves each dataset complete exactly once in the committed output. Row
counts come from an ``Observation`` on the write itself: no second pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitscope.plans import operational, strategic, tactical
from habitscope.sources import sinks
from habitscope.sources.tables import Tables

Analysis = Callable[[Tables], DataFrame]

STRATEGIC: dict[str, Analysis] = {
    "strategic_metrics": strategic.strategic_metrics,
    "productivity_by_age": strategic.productivity_by_age,
    "platform_kpis": strategic.platform_kpis,
    "job_burnout_stress_matrix": strategic.job_burnout_stress_matrix,
    "social_time_vs_productivity": strategic.social_time_vs_productivity,
    "stress_vs_screen_time": strategic.stress_vs_screen_time,
    "platform_preference": strategic.platform_preference,
    "job_satisfaction_by_platform": strategic.job_satisfaction_by_platform,
    "burnout_stress_dense_matrix": strategic.burnout_stress_dense_matrix,
    "screen_stress_histogram2d": strategic.screen_stress_histogram2d,
    "platform_preference_share": strategic.platform_preference_share,
}

OPERATIONAL: dict[str, Analysis] = {
    "operational_metrics": operational.operational_metrics,
    "notification_types": operational.notification_types,
    "wellbeing_metrics": operational.wellbeing_metrics,
    "offline_vs_sleep": operational.offline_vs_sleep,
    "focus_app_vs_productivity": operational.focus_app_vs_productivity,
    "notifications_vs_burnout": operational.notifications_vs_burnout,
    "offline_hours_vs_sleep": operational.offline_hours_vs_sleep,
    "weekly_offline_vs_productivity": operational.weekly_offline_vs_productivity,
    "offline_hours_binned_productivity": operational.offline_hours_binned_productivity,
    "focus_app_cohort_pair": operational.focus_app_cohort_pair,
    "notification_burnout_box_summary": operational.notification_burnout_box_summary,
    "wellbeing_score_profile": operational.wellbeing_score_profile,
}
OPERATIONAL_SIDE: dict[str, Analysis] = {
    "notification_burnout_box_outliers": operational.notification_burnout_box_outliers,
}

TACTICAL: dict[str, Analysis] = {
    "tactical_metrics": tactical.tactical_metrics,
    "breaks_vs_stress": tactical.breaks_vs_stress,
    "age_vs_productivity": tactical.age_vs_productivity,
    "age_productivity_scatter": tactical.age_productivity_scatter,
    "social_media_by_job_type": tactical.social_media_by_job_type,
    "gender_job_productivity": tactical.gender_job_productivity,
    "sleep_productivity": tactical.sleep_productivity,
    "platform_usage_time": tactical.platform_usage_time,
    "wellbeing_app_impact": tactical.wellbeing_app_impact,
}

REPORTS = {"strategic": STRATEGIC, "operational": OPERATIONAL, "tactical": TACTICAL}

# The 25 dashboard endpoints, in the order the three dashboards list them.
ENDPOINTS: dict[str, Analysis] = {**STRATEGIC, **OPERATIONAL, **TACTICAL}
for _derived in ("burnout_stress_dense_matrix", "screen_stress_histogram2d", "platform_preference_share",
                 "offline_hours_binned_productivity", "focus_app_cohort_pair", "notification_burnout_box_summary",
                 "wellbeing_score_profile"):
    ENDPOINTS.pop(_derived)
KPI_ENDPOINTS = ("strategic_metrics", "operational_metrics", "wellbeing_metrics", "tactical_metrics")
NESTED_ENDPOINTS = {"wellbeing_app_impact": "cohort"}
# Endpoints returning the joined rows themselves or a row per free-text job title grow with the input:
# written as JSON-lines parts, in order.
ROW_ENDPOINTS = ("job_burnout_stress_matrix", "social_media_by_job_type", "gender_job_productivity",
                 "social_time_vs_productivity", "stress_vs_screen_time", "offline_vs_sleep",
                 "notifications_vs_burnout", "offline_hours_vs_sleep", "weekly_offline_vs_productivity",
                 "breaks_vs_stress", "age_productivity_scatter", "sleep_productivity")

COUNTS_SCHEMA = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("rows", T.LongType())])


def run_concurrently(tasks: Iterable[Callable[[], object]], workers: int = 4) -> list:
    """Run independent Spark actions from a few threads, so small jobs overlap instead of
    queueing; results come back in task order and the first failure is raised."""
    tasks = list(tasks)
    if workers <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]


def write_counted(df: DataFrame, path: str, name: str) -> int:
    """Write ``df`` as JSON records to ``path`` and return its row count, observed during the write."""
    obs = Observation(name)
    sinks.write_records(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def run_report(t: Tables, datasets: dict[str, Analysis], output: str,
               side: dict[str, Analysis] | None = None,
               extra: dict[str, Callable[[str], None]] | None = None) -> DataFrame:
    """Compute and write each dataset to ``<version>/<name>`` under ``output``, then commit the
    version; return one row per dataset with its row count. Side datasets and ``extra`` writers
    (given the version folder) are written too but not listed. A stopped run leaves an
    uncommitted version that readers of ``sinks.latest_version`` never see; the rerun writes a
    complete new one."""
    target = sinks.new_version(output)
    everything = {**datasets, **(side or {})}
    # Building the frames opens the tables that they read, before the threads share them.
    frames = {name: analysis(t) for name, analysis in everything.items()}
    tasks = [lambda n=n, df=df: write_counted(df, f"{target}/{n}", n) for n, df in frames.items()]
    tasks += [lambda w=w: w(target) for w in (extra or {}).values()]
    counted = run_concurrently(tasks)
    counts = [(name, c) for name, c in zip(everything, counted) if name in datasets]
    sinks.mark(t.spark, target)
    return t.spark.createDataFrame(counts, COUNTS_SCHEMA)


def strategic_report(t: Tables, output: str) -> DataFrame:
    return run_report(t, STRATEGIC, output)


def operational_report(t: Tables, output: str) -> DataFrame:
    """The operational datasets, plus the box-plot outlier rows as a side dataset."""
    return run_report(t, OPERATIONAL, output, side=OPERATIONAL_SIDE)


def tactical_report(t: Tables, output: str) -> DataFrame:
    """The tactical datasets, plus the wellbeing-app comparison as one nested JSON document."""
    t.require("productivity", "productivity_score", "focus_score")
    t.require("work_routine", "stress_level")
    t.require("digital_wellbeing", "uses_wellbeing_apps")
    def nested(target: str) -> None:
        sinks.to_document(tactical.wellbeing_app_impact(t), key="cohort").write.text(
            f"{target}/wellbeing_app_impact_document")

    return run_report(t, TACTICAL, output, extra={"wellbeing_app_impact_document": nested})


SNAPSHOT_SCHEMA = T.StructType([T.StructField("endpoint", T.StringType()), T.StructField("rows", T.LongType()),
                                T.StructField("written_at", T.TimestampType())])


def dashboard_snapshot(t: Tables, root: str) -> DataFrame:
    """Write all 25 endpoint responses as a new snapshot version under ``root`` and publish it.

    KPI endpoints are one JSON object and the wellbeing-app endpoint the nested cohort object; the
    grouped endpoints are one JSON array of row objects in the endpoint's order, each a single text
    file. The row-level endpoints, as large as their joins, and those with a row per job title, which is
    free text, are written as JSON lines across part files (the array is their concatenation), so no
    single task holds them.
    The version becomes visible to readers (``sinks.latest_version``) only once every endpoint is
    written, so readers see either the previous or the new complete set. A rerun after a stop
    writes a new version; the unpublished one is never read."""
    spark = t.spark
    target = sinks.new_version(root)
    frames = {name: analysis(t) for name, analysis in ENDPOINTS.items()}

    def write(name: str, df: DataFrame) -> int:
        path = f"{target}/{name}"
        if name in KPI_ENDPOINTS:
            sinks.to_document(df).write.text(path)
            return 1
        if name in NESTED_ENDPOINTS:
            sinks.to_document(df, key=NESTED_ENDPOINTS[name]).write.text(path)
            return 2
        if name in ROW_ENDPOINTS:
            return write_counted(df, path, name)
        obs = Observation(name)
        sinks.to_json_array(df.observe(obs, F.count(F.lit(1)).alias("rows"))).write.text(path)
        return int(obs.get["rows"])

    counted = run_concurrently([lambda n=n, df=df: write(n, df) for n, df in frames.items()])
    counts = list(zip(ENDPOINTS, counted))
    written_at = dt.datetime.now(dt.timezone.utc)
    sinks.mark(spark, target)
    return spark.createDataFrame([(n, c, written_at) for n, c in counts], SNAPSHOT_SCHEMA)


def report(t: Tables, name: str, output: str) -> DataFrame:
    """Run one dashboard's report by name: 'strategic', 'operational' or 'tactical'."""
    runners = {"strategic": strategic_report, "operational": operational_report, "tactical": tactical_report}
    if name not in runners:
        raise ValueError(f"unknown report {name!r}; expected one of {sorted(runners)}")
    return runners[name](t, output)
