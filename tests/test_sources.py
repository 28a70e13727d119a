"""Loading with declared schemas, JSON sinks and versioned publishing."""

import json

import pytest
from pyspark.sql import functions as F

from habitscope.sources import sinks
from habitscope.sources.schema import ALL_TABLES, SCHEMAS
from habitscope.sources.tables import SchemaError, load_report, load_table, load_tables


def _copy_tables(spark, data_dir, target, changes=None):
    changes = changes or {}
    for name in ALL_TABLES:
        df = spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet"))
        if name in changes:
            df = changes[name](df)
        df.write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_load_reports_rows_and_registers_views(spark, data_dir):
    t = load_tables(spark, str(data_dir / "sf0.001"), eager=True)
    report = {r["table_name"]: (r["rows"], r["missing_optional"]) for r in load_report(t).collect()}
    assert set(report) == set(ALL_TABLES)
    assert report["respondents"][0] == spark.read.parquet(str(data_dir / "sf0.001/respondents.parquet")).count()
    assert all(missing == [] for _, missing in report.values())
    assert spark.sql("SELECT count(*) FROM platforms").first()[0] == report["platforms"][0]


def test_missing_optional_columns_are_reported(spark, data_dir, scratch):
    _copy_tables(spark, data_dir, scratch, {"productivity": lambda df: df.drop("focus_score", "productivity_score")})
    t = load_tables(spark, scratch, eager=True)
    report = {r["table_name"]: r["missing_optional"] for r in load_report(t).collect()}
    assert report["productivity"] == ["focus_score", "productivity_score"]
    with pytest.raises(SchemaError, match="productivity"):
        t.require("productivity", "focus_score")


def test_missing_required_column_fails_with_its_name(spark, data_dir, scratch):
    _copy_tables(spark, data_dir, scratch, {"health_habits": lambda df: df.drop("sleep_hours")})
    with pytest.raises(SchemaError, match="health_habits.*sleep_hours"):
        load_tables(spark, scratch, eager=True)


def test_uncastable_values_fail_and_castable_text_loads(spark, data_dir, scratch):
    _copy_tables(spark, data_dir, scratch, {"respondents": lambda df: df.withColumn("age", F.col("age").cast("string"))})
    t = load_tables(spark, scratch, eager=True)
    assert dict(t.respondents.dtypes)["age"] == "int"
    bad = f"{scratch}/bad"
    _copy_tables(spark, data_dir, bad, {"respondents": lambda df: df.withColumn(
        "age", F.when(F.col("user_id") % 7 == 0, F.lit("unknown")).otherwise(F.col("age").cast("string")))})
    with pytest.raises(SchemaError, match="respondents column age"):
        load_tables(spark, bad, eager=True)


def test_json_records_keep_null_keys_and_text(spark, scratch):
    # Made-up rows, including non-ASCII text and stray spaces.
    df = spark.createDataFrame([("Zürich ", None, 1.5), (None, 3, None)], "a string, b int, c double")
    sinks.write_records(df, f"{scratch}/out")
    lines = [json.loads(r[0]) for r in spark.read.text(f"{scratch}/out").collect()]
    assert sorted(lines, key=str) == sorted([{"a": "Zürich ", "b": None, "c": 1.5},
                                             {"a": None, "b": 3, "c": None}], key=str)
    records = [json.loads(r["record"]) for r in sinks.json_records(df).collect()]
    assert all(set(r) == {"a", "b", "c"} for r in records)


def test_nested_document(spark):
    df = spark.createDataFrame([("app_users", 1.0, None), ("non_users", 2.0, 3.0)], "cohort string, p double, s double")
    doc = json.loads(sinks.to_document(df, key="cohort").first()["document"])
    assert doc == {"app_users": {"p": 1.0, "s": None}, "non_users": {"p": 2.0, "s": 3.0}}


def test_publish_ignores_uncommitted_versions(spark, scratch):
    root = f"{scratch}/table"
    first = sinks.publish(spark.range(3), root)
    # A stopped run leaves a version folder without its commit marker.
    spark.range(10).write.parquet(sinks.new_version(root))
    assert sinks.latest_version(spark, root) == first
    assert sinks.read_latest(spark, root).count() == 3
    second = sinks.publish(spark.range(5), root)
    assert second != first and sinks.read_latest(spark, root).count() == 5


def test_text_formats_load_with_declared_types(spark, data_dir, scratch):
    for name in ALL_TABLES:
        df = spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet"))
        df.write.option("header", "true").csv(f"{scratch}/csv/{name}.csv")
        df.write.json(f"{scratch}/json/{name}.json")
        df.write.orc(f"{scratch}/orc/{name}.orc")
    parquet = load_tables(spark, str(data_dir / "sf0.001"), register=False)
    for fmt in ("csv", "json", "orc"):
        options = {"header": "true"} if fmt == "csv" else {}
        t = load_tables(spark, f"{scratch}/{fmt}", format=fmt, register=False, **options)
        assert dict(t.productivity.dtypes) == dict(parquet.productivity.dtypes)
        assert t.respondents.count() == parquet.respondents.count()
        assert t.health_habits.agg(F.sum("sleep_hours")).first()[0] == \
            parquet.health_habits.agg(F.sum("sleep_hours")).first()[0]


def test_command_line_runs_a_job(spark, data_dir, scratch, capsys):
    from habitscope.__main__ import main
    main(["--list"])
    assert "platform_kpis" in capsys.readouterr().out.split()
    main(["strategic_metrics", str(data_dir / "sf0.001"), "--output", f"{scratch}/cli"])
    target = capsys.readouterr().out.strip()
    record = json.loads(spark.read.text(target).first()[0])
    assert set(record) == {"avg_social_media_time", "avg_productivity", "avg_stress", "avg_satisfaction"}
    assert sinks.latest_version(spark, f"{scratch}/cli") == target


def test_optional_column_present_only_in_newer_files(spark, data_dir, scratch):
    prod = spark.read.parquet(str(data_dir / "sf0.001" / "productivity.parquet"))
    folder = f"{scratch}/evolving/productivity.parquet"
    prod.where("user_id % 4 = 1").drop("focus_score").write.parquet(f"{folder}/part=old")
    prod.where("user_id % 4 <> 1").write.parquet(f"{folder}/part=new")
    df, _ = load_table(spark, f"{scratch}/evolving", "productivity")
    assert df.columns == [f.name for f in SCHEMAS["productivity"].fields]
    assert 0 < prod.where("user_id % 4 = 1").count() < prod.count()
    counts = df.agg(F.count("focus_score"), F.count(F.lit(1))).first()
    expected = prod.where("user_id % 4 <> 1").agg(F.count("focus_score")).first()[0]
    assert counts[0] == expected and counts[1] == prod.count()


def test_csv_columns_are_found_by_name(spark, data_dir, scratch):
    df = spark.read.parquet(str(data_dir / "sf0.001" / "respondents.parquet"))
    df.select("job_type", "submitted_at", "age", "user_id", "gender").write.option("header", "true").csv(f"{scratch}/respondents.csv")
    got, _ = load_table(spark, scratch, "respondents", "csv")
    sums = [F.count(F.lit(1)), F.sum("user_id"), F.sum("age"), F.count("job_type")]
    assert got.agg(*sums).first() == df.agg(*sums).first()


@pytest.mark.parametrize("format, age", [("csv", "'unknown'"), ("json", None), ("parquet", "24.7D"), ("json", "'24.7'")])
def test_values_that_would_be_lost_stop_the_load(spark, data_dir, scratch, format, age):
    df = spark.read.parquet(str(data_dir / "sf0.001" / "respondents.parquet"))
    df = df.withColumn("age", F.expr(age)) if age else df.drop("age")
    df.write.format(format).options(**({"header": "true"} if format == "csv" else {})).save(f"{scratch}/respondents.{format}")
    with pytest.raises(SchemaError, match="respondents.*age"):
        load_table(spark, scratch, "respondents", format)


@pytest.mark.parametrize("order", [("old", "new"), ("new", "old")])
def test_every_file_of_a_folder_needs_the_required_columns(spark, data_dir, scratch, order):
    rows = spark.read.parquet(str(data_dir / "sf0.001/health_habits.parquet")).coalesce(1)
    for name in order:
        (rows.drop("sleep_hours") if name == "old" else rows).write.mode("append").parquet(f"{scratch}/health_habits.parquet")
    with pytest.raises(SchemaError, match="health_habits lacks required column sleep_hours"):
        load_table(spark, scratch, "health_habits")
