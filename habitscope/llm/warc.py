"""Writing web pages as WARC archives in which repeated payloads are stored once.

Only headers move to find repeats: page ids are brought together by payload digest, and the smallest
id of each digest keeps the payload. The other pages become revisit records that refer to it. Each
record is a gzip member of its own, as readers of web archives expect, and an index tells where it lies.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitscope.llm.binary_files import new_file, qualified
from habitscope.llm.store import map_batches, stored

#: Payloads below this many bytes are always stored: a revisit record would not be smaller.
LEAST_BYTES = 100
#: Archives are read in batches of about this many bytes of payload.
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, type string, uri string, digest string, refers_to string, bytes long, payload binary"
END = "\r\n"


def record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", records_per_file: int = 1000) -> None:
    """Write one record per page to archives ``pages-<task>-<number>.warc.gz`` in ``path``, a new folder,
    and the table ``index`` there: ``record_id``, ``file``, and ``offset`` and ``length`` of the record's
    gzip member, so that a single record can be read alone.

    Of the pages with the same payload of at least 100 bytes, the one with the smallest id is written
    as a response and the others as revisits of it. A null payload is empty. Pages that repeat both id and
    payload of a response are responses too. A null id is never the smallest. Other columns are not read."""
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"))
    headers = rows.where(F.col("bytes") >= LEAST_BYTES).select("digest", "page")
    first = headers.groupBy("digest").agg(F.min("page").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null").drop("n")
    revisits = headers.join(first, "digest").where("not (page <=> original)").distinct()
    told = revisits.select(F.col("digest").alias("same"), F.col("page").alias("by"), "original")
    rows = rows.join(told, F.col("digest").eqNullSafe(F.col("same")) & F.col("page").eqNullSafe(F.col("by")), "left")

    again = F.col("original").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("bytes").cast("string"), F.lit(END + END))
    body = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    fields = [
        ("WARC-Type", F.when(again, "revisit").otherwise("response")), ("WARC-Record-ID", record_id(F.col("page"))), ("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")), ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(again, record_id(F.col("original")))), ("WARC-Profile", F.when(again, F.lit(PROFILE))),
        ("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", F.octet_length(body).cast("string")),
    ]
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit("")) for name, value in fields]
    record = F.concat(F.lit(f"WARC/1.1{END}"), *lines, F.lit(END), body, F.lit(END + END))
    folder = qualified(pages.sparkSession, path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        found = enumerate(chain.from_iterable(zip(*batch.columns, strict=True) for batch in batches))
        for number, own in groupby(found, lambda row: row[0] // records_per_file):
            name, index, offset = f"pages-{task:06d}-{number:06d}.warc.gz", [], 0
            with new_file(f"{folder}/{name}") as out:
                for _, (page, text) in own:
                    member = gzip.compress(text.as_buffer(), 6, mtime=0)
                    out.write(member)
                    index.append((page.as_py(), name, offset, len(member)))
                    offset += len(member)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*index, strict=True)], ["record_id", "file", "offset", "length"])

    # In a fixed order, a task that runs again writes the same archives.
    ordered = rows.sortWithinPartitions("digest", "page", "url").select(record_id(F.col("page")).alias("record_id"), record.alias("record"))
    map_batches(ordered, write, "record_id string, file string, offset long, length long").write.parquet(f"{path}/index")


def records(archive: BinaryIO) -> Iterator[tuple]:
    """The records of an archive, one at a time, by the lengths in their headers."""
    while archive.readline():
        head = dict(line.decode().removesuffix(END).split(": ", 1) for line in iter(archive.readline, END.encode()))
        content = archive.read(int(head["Content-Length"]))
        archive.read(4)
        body = content.index(b"\r\n\r\n") + 4
        size = next(int(line[15:]) for line in content[:body].split(b"\r\n") if line.startswith(b"Content-Length:"))
        payload = None if head["WARC-Type"] == "revisit" else content[body:]
        yield head["WARC-Record-ID"], head["WARC-Type"], head["WARC-Target-URI"], head["WARC-Payload-Digest"].removeprefix("sha256:"), head.get("WARC-Refers-To"), size, payload


def read_archives(spark, path: str) -> DataFrame:
    """The records of all archives under ``path``: ``record_id``, ``type``, ``uri``, ``digest``,
    ``refers_to``, ``bytes`` (of the full payload) and ``payload`` (null for revisits)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORD.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for row in records(gzip.open(io.BytesIO(archive.as_py()))):
                    rows.append(row)
                    size += 1000 + len(row[-1] or b"")
                    if size > BATCH_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    return map_batches(spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content"), read, RECORD)


def resolve_revisits(archived: DataFrame) -> DataFrame:
    """Each record with its full payload's ``digest`` and ``bytes``, taken for revisits from the response
    that they refer to; both are measured on the stored payload. The archives are read once."""
    found = archived.select("record_id", "type", "uri", "refers_to", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("bytes"))
    found = stored(found, "headers")
    responses = found.where("type = 'response'")
    originals = responses.select(F.col("record_id").alias("refers_to"), "digest", "bytes").dropDuplicates(["refers_to"])
    revisits = found.where("type = 'revisit'").drop("digest", "bytes").join(originals, "refers_to", "left")
    return responses.unionByName(revisits)
