"""Intermediate tables in the folder that all executors share, and code for their Python workers."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import habitscope
from habitscope.session import checkpoint_root

_shipped: set[str] = set()
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``df.mapInArrow``, for functions that use this package: an application sends it to its
    executors once, so that it need not be installed there."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = Path(habitscope.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='habitscope-')}/habitscope", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
    return df.mapInArrow(function, schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, for steps that need much memory per row."""
    for batch in batches:
        for lo in range(0, batch.num_rows, rows):
            yield batch.slice(lo, rows)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder that no other run uses, under the session's checkpoint folder. It is left in place,
    since results that are computed later still read it, except within ``intermediate_tables``."""
    path = f"{checkpoint_root(spark)}/habitscope-llm/{name}-{uuid.uuid4().hex}"
    if (made := _made.get()) is not None:
        made.append(path)
    return path


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete at the end of the block, also after an error, what operators called in it have stored for
    themselves. Write their results within the block; afterwards they can't be computed any more."""
    made: list[str] = []
    before = _made.set(made)
    try:
        yield
    finally:
        _made.reset(before)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, made):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str, level: int = 3) -> DataFrame:
    """Compute ``df`` once and write it where a lost executor does not take it along; returns the
    written table. A higher ``level`` of compression takes more time and less disk."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", level).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
