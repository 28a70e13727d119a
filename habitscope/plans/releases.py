"""Tables made for others to build on: the clean survey, an anonymous release, and the tables without
respondents who withdrew. Each is published as one version, so readers see all of it or none."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscope.functions.expressions import clean_label
from habitscope.plans.habits import DEMOGRAPHICS, with_demographics
from habitscope.plans.profiles import WIDE_COLUMNS, latest_rows
from habitscope.plans.quality import VALID_RANGES, invalid
from habitscope.plans.reports import run_concurrently
from habitscope.sources import sinks
from habitscope.sources.schema import RESPONDENT_TABLES
from habitscope.sources.tables import Tables

LABELS = ("gender", "job_type", "social_platform_preference")


def _cleaned(df: DataFrame, name: str) -> DataFrame:
    """Each respondent's latest row with impossible values removed and labels merged. ``cleared`` lists the
    columns that lost a value."""
    ranges = VALID_RANGES[name]
    bad = {c: invalid(c, *ranges[c]) for c in ranges}
    columns = [F.when(~bad[c], F.col(c)).alias(c) if c in bad else clean_label(c).alias(c) if c in LABELS else F.col(c) for c in df.columns]
    cleared = F.filter(F.array(*[F.when(b, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))) for c, b in bad.items()]), lambda x: x.isNotNull())
    return latest_rows(df).select(*columns, cleared.alias("cleared"))


def clean_survey_build(t: Tables, root: str) -> DataFrame:
    """Write the six clean tables as ``<name>.parquet`` into a new version under ``root``, with ``cleared``, a row
    for each value that was removed, and ``columns``; return the latter: per answer column, the table's
    rows, and the values cleared, filled and distinct.

    A version is committed when all of it is written. A rerun adds a version that replaces the one before;
    a stopped one leaves nothing that is read."""
    spark, target = t.load_all().spark, sinks.new_version(root)
    staged = {name: _cleaned(t[name], name) for name in RESPONDENT_TABLES}
    run_concurrently([lambda n=name, df=df: df.write.parquet(f"{target}/{n}.parquet") for name, df in staged.items()])
    written = {name: spark.read.schema(df.schema).parquet(f"{target}/{name}.parquet") for name, df in staged.items()}

    cleared = [df.select("user_id", F.lit(name).alias("table_name"), F.explode("cleared").alias("c")).select("user_id", "table_name", "c.*") for name, df in written.items()]
    reduce(DataFrame.unionByName, cleared).write.parquet(f"{target}/cleared")
    parts = []
    for name, df in written.items():
        answers = [c for c in df.columns if c not in ("user_id", "submitted_at", "cleared")]
        lost = F.exists("cleared", lambda x: x["column_name"] == F.col("column_name"))
        # Adding 0.0 makes one zero of both.
        value = lambda c: (F.col(c) + F.lit(0.0) if df.schema[c].dataType.typeName() == "double" else F.col(c)).cast("string")
        long = df.select("cleared", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in answers])).alias("a")).select("cleared", "a.*")
        # Equal values are counted together first, so no task holds a column's values.
        values = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"), F.count_if(lost).alias("cleared"))
        found = values.groupBy("column_name").agg(F.sum("n").alias("rows"), F.sum("cleared").alias("cleared"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"), F.count("value").alias("distinct_values"))
        every = spark.createDataFrame([(name, c) for c in answers], "table_name string, column_name string")
        parts.append(every.join(found, "column_name", "left").fillna(0).select("table_name", *found.columns))
    reduce(DataFrame.unionByName, parts).write.parquet(f"{target}/columns")
    sinks.mark(spark, target)
    return spark.read.parquet(f"{target}/columns")


def anonymous_survey_release(profile: DataFrame, root: str, least: int = 5) -> DataFrame:
    """Write respondents' answers for outside readers into a new version under ``root`` and return them. No
    ids, exact ages or times are in it, and every combination of age group, gender and job occurs at least
    ``least`` times: rarer jobs are hidden first, and who is then still in a small group is left out.
    ``report`` beside the ``answers`` says how many these were."""
    spark, target = profile.sparkSession, sinks.new_version(root)
    rows = with_demographics(profile)
    groups = rows.groupBy(*DEMOGRAPHICS).agg(F.count(F.lit(1)).alias("n"))
    groups = groups.withColumn("shown", F.when(F.col("n") >= least, F.col("job_type")))
    sizes = groups.groupBy(F.col("age_group").alias("a"), F.col("gender").alias("g"), F.col("shown").alias("s")).agg(F.sum("n").alias("size"))
    groups = groups.join(sizes, F.col("age_group").eqNullSafe(F.col("a")) & F.col("gender").eqNullSafe(F.col("g")) & F.col("shown").eqNullSafe(F.col("s"))).drop("a", "g", "s")
    groups.write.parquet(f"{target}/groups")
    groups = spark.read.parquet(f"{target}/groups")

    kept = groups.where(F.col("size") >= least).select(*[F.col(c).alias(f"{c}__") for c in DEMOGRAPHICS], "shown")
    answers = [c for name, columns in WIDE_COLUMNS.items() if name != "respondents" for c in columns.values()]
    match = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{c}__")) for c in DEMOGRAPHICS])
    rows.join(kept, match).select("age_group", "gender", F.col("shown").alias("job_type"), *answers).write.parquet(f"{target}/answers")
    hidden = F.col("job_type").isNotNull() & F.col("shown").isNull()
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    groups.agg(total(F.col("size") < least).alias("left_out"), total(hidden & (F.col("size") >= least)).alias("jobs_hidden")).write.json(f"{target}/report")
    sinks.mark(spark, target)
    return spark.read.parquet(f"{target}/answers")


WITHDRAWABLE = (*RESPONDENT_TABLES, "social_platform_usage")


def withdraw_respondents(t: Tables, withdrawn: DataFrame, root: str, derived: tuple[str, ...] = ()) -> DataFrame:
    """Write all tables that hold respondents without those in ``withdrawn`` (``user_id``) into a new version
    under ``root``, which ``load_tables`` can open, and return how many rows and users each lost.

    ``derived`` names published tables with a ``user_id``; each gets a new version without them as well. All
    versions are committed at the end, so a stop before leaves every table as it was. Earlier versions stay
    in place: delete them once no reader is left."""
    spark, target = t.spark, sinks.new_version(root)
    ids = withdrawn.select("user_id").where("user_id is not null").distinct()
    marked = {name: t[name].join(ids.withColumn("gone", F.lit(True)), "user_id", "left").select(*t[name].columns, "gone") for name in WITHDRAWABLE}
    counts = [df.groupBy("user_id", "gone").agg(F.count(F.lit(1)).alias("n")).agg(
        F.lit(name).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(F.col("gone"), F.col("n"))), F.lit(0)).alias("removed"), F.count("gone").alias("users")) for name, df in marked.items()]
    writes = [lambda n=name, df=df: df.where("gone is null").drop("gone").write.parquet(f"{target}/{n}.parquet") for name, df in marked.items()]
    writes.append(lambda: reduce(DataFrame.unionByName, counts).write.parquet(f"{target}/removed"))
    renewed = [target]
    for folder in derived:
        renewed.append(sinks.new_version(folder))
        writes.append(lambda old=sinks.read_latest(spark, folder), new=renewed[-1]: old.join(ids, "user_id", "left_anti").select(*old.columns).write.parquet(new))
    run_concurrently(writes)
    for version in renewed:
        sinks.mark(spark, version)
    return spark.read.parquet(f"{target}/removed")
