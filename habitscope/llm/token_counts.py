"""Counting the tokens of documents in flat token files that have no index.

A flat file is one long run of token ids in which an end-of-document id follows each document. It is
read by byte ranges that start and end anywhere, spread over all tasks. Each range is searched for end
ids at once; a prefix scan over one small row per range then finds where the document that runs into a
range began, and how many documents ended before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitscope.llm.binary_files import new_file, qualified, read_range
from habitscope.llm.store import map_batches, slices, stored
from habitscope.llm.tokenizer import encoder

#: Token ids in a range that is searched at once, and bytes that a task reads in all.
BLOCK, TASK_BYTES = 1 << 21, 64 << 20


def write_flat_files(docs: DataFrame, ranks: str, separator: int, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize documents into flat files in the folder ``path``, one for each task; returns which
    document is where: ``name`` (the file's), ``position`` (from 0) and the id column.

    A null or empty text has its end id alone. Repeated rows are all written."""
    folder = qualified(docs.sparkSession, path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs again may get its rows in another order, so each run has its own name.
        name, position, tokens = f"{uuid.uuid4().hex}.bin", 0, encoder(ranks)
        with new_file(f"{folder}/{name}") as out:
            for part in slices(batches, 1000):
                ids, bounds = tokens.encode(part.column(1))
                out.write(np.insert(ids, bounds[1:], separator).astype(tokens.dtype, copy=False))
                places = pa.array(np.arange(position, position + part.num_rows))
                yield pa.RecordBatch.from_arrays([pa.array([name]).take(pa.array(np.zeros(part.num_rows, np.int64))), places, part.column(0)], ["name", "position", "doc"])
                position += part.num_rows

    rows = docs.select(id_column, text_column)
    places = map_batches(rows, write, f"name string, position long, doc {rows.schema[0].dataType.simpleString()}")
    return stored(places, "flat").withColumnRenamed("doc", id_column)


def count_tokens(files: DataFrame, separator: int, dtype: np.dtype, block: int = BLOCK) -> DataFrame:
    """The documents of flat token files: ``path``, ``position`` (from 0 in the file), ``start`` (ids
    before it there) and ``n_tokens``, without the end id.

    ``files`` has ``path`` and ``length`` in bytes; the files hold little-endian numbers of ``dtype`` and
    nothing else. An empty document counts 0 tokens. Ids behind a file's last end id belong to no
    finished document and give no row, and neither does a last number that is cut off."""
    width = dtype.itemsize

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in slices(batches, 1):
            path, begin, size = (column[0].as_py() for column in row.columns)
            ends = np.flatnonzero(np.frombuffer(read_range(path, begin * width, size * width), dtype) == separator) + begin
            yield pa.RecordBatch.from_arrays([row.column(0), row.column(1), pa.array([ends], pa.list_(pa.int64()))], ["path", "begin", "ends"])

    total = files.agg(F.sum("length")).first()[0] or 0
    size = F.floor(F.col("length") / width)
    ranges = files.where(size > 0).select("path", size.alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), size - 1, F.lit(block).cast("long"))).alias("begin"))
    ranges = ranges.select("path", "begin", F.least(F.lit(block), F.col("size") - F.col("begin")).alias("size"))
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES)
    found = stored(map_batches(ranges.repartition(tasks), scan, "path string, begin long, ends array<long>").where(F.size("ends") > 0), "ends")

    before = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("path", "begin", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last"))
    sums = sums.select("path", "begin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ended"), F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open"))
    starts = F.concat(F.array("open"), F.transform(F.slice("ends", F.lit(1), F.size("ends") - 1), lambda end: end + 1))
    spans = F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
    each = found.join(sums, ["path", "begin"]).select("path", "ended", F.posexplode(spans).alias("k", "span"))
    return each.select("path", (F.col("ended") + F.col("k")).alias("position"), F.col("span.start").alias("start"), (F.col("span.end") - F.col("span.start")).alias("n_tokens"))
