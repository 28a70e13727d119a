"""Streaming and incremental jobs: results equal the batch answer, with the input arriving in
several files and the jobs restarted in between."""

import pytest
from pyspark.sql import functions as F

from habitscope.plans import operational
from habitscope.plans.profiles import latest_rows
from habitscope.sources.tables import load_tables
from habitscope.streaming import jobs as streams

from .compare import assert_same_rows


def _land(spark, source, target, name, parts, order):
    """Write a table as ``parts`` files named ``<name>_<i>`` in arrival order; return their folders."""
    df = spark.read.parquet(f"{source}/{name}.parquet")
    bounds = df.select(F.percentile_approx(order, [i / parts for i in range(1, parts)], 1000)).first()[0]
    folders, lower = [], None
    for i, upper in enumerate(list(bounds) + [None]):
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (F.col(order) > lower)
        if upper is not None:
            cond = cond & (F.col(order) <= upper)
        folder = f"{target}/{name}_{i}"
        df.where(cond).write.parquet(folder)
        folders.append(folder)
        lower = upper
    return folders


@pytest.fixture()
def landing(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.001")
    staged, live = tmp_path / "staged", tmp_path / "live"
    spark.read.parquet(f"{source}/platforms.parquet").write.parquet(f"{live}/platforms.parquet")
    return source, str(staged), str(live)


def _move(folder, live):
    import shutil
    shutil.copytree(folder, f"{live}/{folder.rsplit('/', 1)[1]}")


def test_incremental_load_picks_up_new_files_once(spark, landing, tmp_path):
    source, staged, live = landing
    files = _land(spark, source, staged, "social_platform_usage", 3, "received_at")
    work = str(tmp_path / "work")
    _move(files[0], live)
    _move(files[1], live)
    streams.usage_log_incremental_load(spark, live, work, max_files=1)
    _move(files[2], live)
    got = streams.usage_log_incremental_load(spark, live, work)
    again = streams.usage_log_incremental_load(spark, live, work)

    t = load_tables(spark, source)
    m = F.col("estimated_time_spent")
    expected = (t.social_platform_usage.join(t.platforms.select("platform_id"), "platform_id", "left_semi")
                .where(m.isNull() | (~F.isnan(m) & m.between(0, 1440))).dropDuplicates(["usage_id"])
                .select(*got.columns))
    assert_same_rows(got.collect(), expected.collect(), ordered=False)
    assert again.count() == got.count()
    quarantine = spark.read.parquet(f"{work}/quarantine")
    assert quarantine.count() == t.social_platform_usage.select("usage_id").distinct().count() - got.count()


def test_daily_usage_stream_counts_late_rows_and_redeliveries_once(spark, landing, tmp_path):
    source, staged, live = landing
    files = _land(spark, source, staged, "social_platform_usage", 3, "received_at")
    work = str(tmp_path / "work")
    _move(files[0], live)
    streams.platform_usage_daily_stream(spark, live, work)
    _move(files[1], live)
    _move(files[2], live)
    got = streams.platform_usage_daily_stream(spark, live, work)

    log = load_tables(spark, source).social_platform_usage.dropDuplicates(["usage_id"])
    day = F.to_date(F.col("recorded_at"))
    expected = log.groupBy("platform_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("estimated_time_spent").alias("total_minutes"))
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect(), ordered=False)


def test_respondent_upsert_and_live_metrics_after_restart(spark, landing, data_dir, tmp_path):
    source, staged, live = landing
    for name in ("respondents", "digital_wellbeing", "digital_behavior", "work_routine"):
        files = _land(spark, source, staged, name, 2, "submitted_at")
        _move(files[0], live)
    streams.streaming_respondent_upsert(spark, live, str(tmp_path / "upsert"))
    streams.live_operational_metrics_stream(spark, live, str(tmp_path / "metrics"))
    for name in ("respondents", "digital_wellbeing", "digital_behavior", "work_routine"):
        _move(f"{staged}/{name}_1", live)
    current = streams.streaming_respondent_upsert(spark, live, str(tmp_path / "upsert"))
    metrics = streams.live_operational_metrics_stream(spark, live, str(tmp_path / "metrics"))

    t = load_tables(spark, source)
    assert_same_rows(current.collect(), latest_rows(t.respondents).collect(), ordered=False)
    assert_same_rows(metrics.collect(), operational.operational_metrics(t).collect(), ordered=True)


def test_live_platform_usage_is_queryable(spark, data_dir, tmp_path):
    from habitscope.plans import tactical
    got = streams.live_platform_usage_stream(spark, str(data_dir / "sf0.001"), str(tmp_path / "live"))
    expected = tactical.platform_usage_time(load_tables(spark, str(data_dir / "sf0.001")))
    assert_same_rows(got.collect(), expected.collect(), ordered=False)
    assert spark.sql("SELECT count(*) FROM live_platform_usage").first()[0] == expected.count()


def test_incremental_load_starts_with_bad_rows_and_survives_a_stop(spark, landing, tmp_path, monkeypatch):
    source, staged, live = landing
    log = spark.read.parquet(f"{source}/social_platform_usage.parquet")
    work = str(tmp_path / "work")
    log.limit(0).write.parquet(f"{live}/social_platform_usage_0")
    assert streams.usage_log_incremental_load(spark, live, work).count() == 0
    log.where("platform_id = 9001").write.parquet(f"{live}/social_platform_usage_1")
    assert streams.usage_log_incremental_load(spark, live, work).count() == 0
    log.where("platform_id <> 9001").write.parquet(f"{live}/social_platform_usage_2")
    with monkeypatch.context() as stopped:  # both tables are written, the batch is not marked as loaded
        stopped.setattr(streams.sinks, "mark", lambda *a: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivision"):
            streams.usage_log_incremental_load(spark, live, work)
    got = streams.usage_log_incremental_load(spark, live, work)
    whole = streams.usage_log_incremental_load(spark, source, str(tmp_path / "once"))
    assert_same_rows(got.collect(), whole.collect(), ordered=False)


def test_live_platform_usage_counts_once_over_restarts(spark, landing, tmp_path):
    from habitscope.plans import tactical
    source, staged, live = landing
    for folder in _land(spark, source, staged, "social_platform_usage", 3, "received_at"):
        _move(folder, live)
        got = streams.live_platform_usage_stream(spark, live, str(tmp_path / "live"), max_files=1)
    assert_same_rows(got.collect(), tactical.platform_usage_time(load_tables(spark, source)).collect(), ordered=False)


def test_new_sessions_are_dealt_out_once(spark, data_dir):
    log = load_tables(spark, str(data_dir / "sf0.001")).social_platform_usage.withColumn("day", F.to_date("recorded_at"))
    days = log.groupBy("day").agg(F.lit(3).alias("files"))
    seen = log.where("usage_id % 2 = 0").select("usage_id", "day")
    got = streams.new_sessions(log, days, 7, seen)
    assert got.rdd.getNumPartitions() == 7
    assert_same_rows(got.collect(), log.where("usage_id % 2 = 1").dropDuplicates(["usage_id"]).collect(), ordered=False)
    plan = streams.new_sessions(log, days, 7)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the other one counts rows by day
    assert "Exchange hashpartitioning(day" in plan and plan.count("Sort [") == 1
