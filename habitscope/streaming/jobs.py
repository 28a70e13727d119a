"""Structured Streaming jobs over the survey sections and the usage log.

Every job reads its tables as file streams with the declared schemas, keeps its progress in a
checkpoint, and maintains its running result as a versioned table (``sinks.publish``) that can be
queried at any time with ``sinks.read_latest``. A restarted job resumes from its checkpoint:
Spark replays at most the unfinished micro-batch, and each batch's write is idempotent, so nothing
is lost or counted twice.

All jobs here use ``Trigger.AvailableNow``: they process whatever has arrived, in bounded
micro-batches, and stop. Schedule them, or swap the trigger for a processing-time one to run
continuously.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitscope.functions.expressions import utc_day
from habitscope.plans.profiles import current_rows, merge_rows
from habitscope.session import tasks_for
from habitscope.sources import sinks
from habitscope.sources.schema import SCHEMAS
from habitscope.sources.tables import load_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
MAX_LATENESS = "22 days"  # usage rows arrive at most 21 days after they happen
FILES_PER_BATCH = 1000  # most new files that one micro-batch takes; a longer backlog takes more batches


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed
    incrementally) unless the session already names a state store."""
    if not spark.conf.get(STATE_STORE_CONF, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(STATE_STORE_CONF):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)


def table_stream(spark: SparkSession, path: str, name: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """A table's files under ``path`` (``<name>*``: one file, or the files of a landing folder) as
    a stream with the declared schema. New files are picked up once each."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{path.rstrip('/')}/{name}*")


def run_available(df: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
                  mode: str = "update") -> None:
    """Process everything available through ``handle`` (a foreachBatch function) and stop."""
    query = (df.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_result(spark: SparkSession, root: str, view: str) -> DataFrame:
    """The newest published result under ``root``, also registered as the temporary view ``view``
    so it can be queried with SQL."""
    df = sinks.read_latest(spark, root)
    if df is not None:
        df.createOrReplaceTempView(view)
    return df


def _publish_whole(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for complete-mode results: each batch is the whole result."""
    def handle(batch: DataFrame, epoch: int) -> None:
        sinks.publish(batch, root)
    return handle


def _upsert(root: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for update-mode results: batch rows replace the rows with their keys.
    Update-mode rows carry whole aggregate values, so replaying a batch changes nothing."""
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        current = sinks.read_latest(spark, root)
        batch = batch.persist()  # read twice below, and the aggregation behind it is stateful
        try:
            merged = batch if current is None else current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
            sinks.publish(merged, root)
        finally:
            batch.unpersist()
    return handle


def platform_usage_daily_stream(spark: SparkSession, path: str, work: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Daily sessions and minutes per platform id from the usage log.

    Re-delivered rows are dropped by a watermarked deduplication on usage_id; rows up to 21 days
    late still reach their own day, whose totals are updated in place."""
    prefer_rocksdb(spark)
    log = table_stream(spark, path, "social_platform_usage", max_files)
    deduped = log.withWatermark("recorded_at", MAX_LATENESS).dropDuplicatesWithinWatermark(["usage_id"])
    daily = deduped.groupBy("platform_id", utc_day("recorded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("estimated_time_spent").alias("total_minutes"))
    run_available(daily, f"{work}/checkpoint", _upsert(f"{work}/result", ["platform_id", "day"]), mode="update")
    return current_result(spark, f"{work}/result", "platform_usage_daily")


def live_platform_usage_stream(spark: SparkSession, path: str, work: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Running mean minutes per platform name. The stream keeps one sum and count per platform id
    (state bounded by the number of ids); each batch pools them by name through the static lookup
    and republishes the whole, small result."""
    prefer_rocksdb(spark)
    platforms, _ = load_table(spark, path, "platforms")
    names = platforms.select("platform_id", "name")
    per_id = table_stream(spark, path, "social_platform_usage", max_files).groupBy("platform_id").agg(
        F.sum("estimated_time_spent").alias("s"), F.count("estimated_time_spent").alias("n"))

    def handle(batch: DataFrame, epoch: int) -> None:
        pooled = batch.join(names, "platform_id").groupBy(F.col("name").alias("platform")).agg(
            F.try_divide(F.sum("s"), F.sum("n").cast("double")).alias("minutes"))
        sinks.publish(pooled, f"{work}/result")

    run_available(per_id, f"{work}/checkpoint", handle, mode="complete")
    return current_result(spark, f"{work}/result", "live_platform_usage")


def live_operational_metrics_stream(spark: SparkSession, path: str, work: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Running operational KPIs over three section streams, merged into one stream and one global
    aggregate, so a single checkpoint covers them all."""
    prefer_rocksdb(spark)
    null_int, null_double = F.lit(None).cast("int"), F.lit(None).cast("double")
    dw = table_stream(spark, path, "digital_wellbeing", max_files).select(
        F.lit(True).alias("wellbeing"), F.col("uses_focus_apps").alias("focus"), null_int.alias("notifications"),
        null_double.alias("offline"), null_int.alias("burnout"))
    db = table_stream(spark, path, "digital_behavior", max_files).select(
        F.lit(False).alias("wellbeing"), null_int.alias("focus"), "number_of_notifications",
        "weekly_offline_hours", null_int.alias("burnout"))
    wr = table_stream(spark, path, "work_routine", max_files).select(
        F.lit(False).alias("wellbeing"), null_int.alias("focus"), null_int.alias("notifications"),
        null_double.alias("offline"), F.col("days_feeling_burnout_per_month").alias("burnout"))
    merged = reduce(DataFrame.union, [dw, db, wr])
    metrics = merged.agg(
        F.try_divide(F.count_if(F.col("wellbeing") & (F.col("focus") == 1)) * F.lit(100.0),
                     F.count_if(F.col("wellbeing")).cast("double")).alias("focus_app_usage_rate"),
        F.avg("notifications").alias("avg_notifications"),
        F.avg("offline").alias("avg_weekly_offline"),
        F.avg("burnout").alias("avg_burnout_days"))
    run_available(metrics, f"{work}/checkpoint", _publish_whole(f"{work}/result"), mode="complete")
    return current_result(spark, f"{work}/result", "live_operational_metrics")


def streaming_respondent_upsert(spark: SparkSession, path: str, work: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Merge streamed respondent submissions into the current respondents table, keeping each
    user's latest submission. The merge is a max, so a replayed batch changes nothing. Each batch adds
    its own rows only; ``profiles.compact`` puts the batches of ``work/current`` together."""
    root = f"{work}/current"

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_rows(batch, root, "respondents")

    run_available(table_stream(spark, path, "respondents", max_files), f"{work}/checkpoint", handle, mode="append")
    current = current_rows(spark, root, "respondents")
    current.createOrReplaceTempView("current_respondents")
    return current


# Valid minutes of a session, inclusive.
MINUTES_RANGE = (0.0, 1440.0)
ROWS_PER_FILE = 1_000_000  # about the most sessions in one file of a loaded day

# The tables that an incremental load fills, and the columns that they have besides the log's.
LOADED = {"clean": T.StructField("day", T.DateType()), "quarantine": T.StructField("reason", T.StringType())}


def loaded_rows(spark: SparkSession, work: str, table: str = "clean") -> DataFrame:
    """What ``usage_log_incremental_load`` has loaded into ``work`` so far: its ``clean`` sessions or the
    rows in ``quarantine``. Read them only this way: the folders may also hold what a stopped batch left,
    which is no part of the tables."""
    schema = T.StructType([*SCHEMAS["social_platform_usage"].fields, LOADED[table], T.StructField("batch", T.StringType())])
    batches = sinks.marks(spark, f"{work}/loaded")
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{work}/{table}").where(F.col("batch").isin(batches))


def new_sessions(rows: DataFrame, days: DataFrame, tasks: int, seen: DataFrame | None = None) -> DataFrame:
    """Each usage_id of ``rows`` once, as first received, without those ``seen`` (``usage_id`` and ``day``).
    ``days`` has the number of ``files`` for each day.

    Rows are dealt out once, by day and, on days with several files, by usage_id. One sort then brings
    re-deliveries together and keeps each day's rows in one run for the writer."""
    columns = rows.columns
    rows = rows.withColumn("loaded", F.lit(False))
    if seen is not None:
        rows = rows.unionByName(seen.select("usage_id", "day", F.lit(True).alias("loaded")), allowMissingColumns=True)
    part = F.pmod(F.xxhash64("usage_id"), F.coalesce("files", F.lit(1)))
    rows = rows.join(F.broadcast(days.select("day", "files")), "day", "left").withColumn("part", part).drop("files").repartition(tasks, "day", "part")
    deliveries = Window.partitionBy("day", "part", "usage_id").orderBy(F.desc("loaded"), "received_at")
    return rows.withColumn("delivery", F.row_number().over(deliveries)).where((F.col("delivery") == 1) & ~F.col("loaded")).select(*columns)


def usage_log_incremental_load(spark: SparkSession, path: str, work: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Load new usage-log files into a clean session table partitioned by day of recorded_at.

    Only files not yet loaded are read (the stream checkpoint tracks them). Each batch drops
    re-delivered usage_ids, within the batch and against rows already loaded between its first and
    last day, sends rows with an unknown platform or minutes outside 0..1440 to a quarantine table
    with a reason, and adds the rest. A batch is written to folders of its own and counts as loaded
    once both are complete; a stopped batch is written anew, and what it left behind is never read."""
    platforms, _ = load_table(spark, path, "platforms")
    known = platforms.select("platform_id").distinct().withColumn("known__", F.lit(True))
    columns = [f.name for f in SCHEMAS["social_platform_usage"].fields]

    def handle(batch: DataFrame, epoch: int) -> None:
        m = F.col("estimated_time_spent")
        lo, hi = MINUTES_RANGE
        reason = (F.when(F.col("known__").isNull(), F.lit("unknown platform_id"))
                  .when(m.isNotNull() & (F.isnan(m) | (m < lo) | (m > hi)), F.lit("minutes out of range")))
        rows = batch.withColumn("day", utc_day("recorded_at"))
        tagged = rows.join(known, "platform_id", "left").withColumn("reason", reason).drop("known__")
        days = rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows")).withColumn("files", F.ceil(F.col("rows") / F.lit(ROWS_PER_FILE))).persist()
        try:
            first, last, count = days.agg(F.min("day"), F.max("day"), F.sum("rows")).first()
            name = f"{epoch}-{uuid.uuid4().hex}"
            seen = None
            if sinks.marks(spark, f"{work}/loaded"):
                seen = loaded_rows(spark, work).where(F.col("day").between(F.lit(first), F.lit(last)))
            clean = new_sessions(tagged.where(F.col("reason").isNull()).select(*columns, "day"), days, tasks_for(count or 0), seen)
            clean.write.partitionBy("day").parquet(f"{work}/clean/batch={name}")
            held = loaded_rows(spark, work, "quarantine").select("usage_id")
            bad = tagged.where(F.col("reason").isNotNull()).dropDuplicates(["usage_id"]).join(held, "usage_id", "left_anti")
            bad.select(*columns, "reason").write.parquet(f"{work}/quarantine/batch={name}")
            sinks.mark(spark, f"{work}/loaded", name)
        finally:
            days.unpersist()

    log = table_stream(spark, path, "social_platform_usage", max_files)
    run_available(log, f"{work}/checkpoint", handle, mode="append")
    return loaded_rows(spark, work).select(*columns)
