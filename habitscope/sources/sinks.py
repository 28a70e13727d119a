"""Writing results: JSON records as the dashboard serves them, nested documents, and published
versions that readers switch to atomically.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}
COMMIT_MARKER = "_COMMITTED"
REPLACED = "_replaced"  # folder of markers named for the versions that are no longer read


def record(df: DataFrame) -> Column:
    """One JSON object per row: keys are the column names, NULL written as null, text as is."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def json_records(df: DataFrame) -> DataFrame:
    """The result as a single ``record`` column of JSON object text, row order kept."""
    return df.select(record(df).alias("record"))


def write_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a result as JSON lines, one object per row with every key present. A sorted result
    keeps its order across the part files. An existing folder is an error unless ``mode`` says
    otherwise: jobs write into fresh version folders instead of replacing files."""
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)


def to_json_array(df: DataFrame) -> DataFrame:
    """The whole result as one JSON array text (a single ``document`` row), rows in the frame's
    order. All rows meet in one task, so use it only on results bounded by their group count."""
    ordered = df.select(F.monotonically_increasing_id().alias("pos__"), record(df).alias("rec__"))
    items = F.array_sort(F.collect_list(F.struct("pos__", "rec__")))
    return ordered.agg(F.concat(F.lit("["), F.array_join(F.transform(items, lambda x: x["rec__"]), ","),
                                F.lit("]")).alias("document"))


def to_document(df: DataFrame, key: str | None = None) -> DataFrame:
    """One JSON object text in a ``document`` column.

    Without ``key`` the frame must hold one row, written as a flat object. With ``key`` each row
    becomes ``key value -> object of the other columns``; the rows are aggregated into one map,
    so use it on small results such as cohort comparisons."""
    if key is None:
        return df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("document"))
    values = [c for c in df.columns if c != key]
    entries = F.collect_list(F.struct(F.col(key).alias("k"), F.struct(*values).alias("v")))
    return df.agg(F.map_from_entries(entries).alias("m")).select(F.to_json("m", JSON_OPTIONS).alias("document"))


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def mark(spark: SparkSession, path: str, name: str = COMMIT_MARKER, text: str = "") -> None:
    """Create (or replace) a small marker file ``path/name``."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/{name}")
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def marks(spark: SparkSession, path: str) -> list[str]:
    """Names of the marker files under ``path``."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the committed versions under ``root`` (folders ``v<time>-<id>`` holding the commit
    marker), oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and \
                fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)):
            found.append(name)
    return sorted(found)


def open_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the committed versions that no other one replaces (see ``replace``), oldest first."""
    # Read before the versions, so that whatever replaces these is among them.
    replaced = set(marks(spark, f"{root.rstrip('/')}/{REPLACED}"))
    return [name for name in versions(spark, root) if name not in replaced]


def replace(spark: SparkSession, root: str, names: list[str]) -> None:
    """Note that a newer committed version holds all that the named ones do. They stay in place for
    readers that have begun, and can be deleted once none is left."""
    for name in names:
        mark(spark, f"{root.rstrip('/')}/{REPLACED}", name)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version under ``root``, or None."""
    found = versions(spark, root)
    return f"{root.rstrip('/')}/{found[-1]}" if found else None


def new_version(root: str) -> str:
    """A fresh folder for a new version: named by the current time (so names sort by age) and a
    random suffix. Nothing is ever written twice to the same folder; a stopped run leaves an
    uncommitted folder that readers ignore."""
    return f"{root.rstrip('/')}/v{time.time_ns() // 1000:016d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, format: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it. Readers of
    ``latest_version`` see the previous version until the commit marker exists."""
    target = new_version(root)
    writer = df.write.format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    mark(df.sparkSession, target)
    return target


def read_latest(spark: SparkSession, root: str, schema=None, format: str = "parquet") -> DataFrame | None:
    """The newest committed version of the table at ``root``, or None when there is none."""
    target = latest_version(spark, root)
    if target is None:
        return None
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(target)
