"""Plain binary files that tasks write whole and read by byte ranges.

Arrow's file systems open them, so they can lie in local or mounted folders, HDFS, S3, Google Cloud
Storage or Azure. Paths are written as Spark writes them, without percent signs for odd characters.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path there."""
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its store: Spark's default one where it names none."""
    if ":/" in path:
        return path
    return spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS").rstrip("/") + path


@contextmanager
def new_file(path: str) -> Iterator[NativeFile]:
    """A file to write, which takes its name once it is complete. A task that runs twice leaves one
    whole file, and a stopped one only a hidden draft."""
    store, place = opened(path)
    folder, name = place.rsplit("/", 1)
    store.create_dir(folder)
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(draft, compression=None) as out:
        yield out
    store.move(draft, place)


def read_range(path: str, start: int, size: int) -> bytes:
    """``size`` bytes of a file from ``start`` on, without reading what lies before."""
    store, place = opened(path)
    with store.open_input_file(place) as file:
        return file.read_at(size, start)


def files_in(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` of the files in a folder; their contents are not read."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")
