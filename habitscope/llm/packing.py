"""Packing documents into training sequences of fixed length by concatenating and cutting.

The first pass tokenizes each document and notes where its ids start within its partition. Prefix
sums over the partitions' totals turn that into places in one endless stream of ids. The second pass
cuts the stream into windows of equal length and records which piece of which document lies where.
Only the last sequence is left short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscope.llm.store import map_batches, stored
from habitscope.llm.tokenizer import encoder, id_type

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def tokenized(docs: DataFrame, ranks: str, separator: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ids of every document with the separator behind them, stored: ``part`` (its partition),
    ``place`` (ids before it there), the id column and ``ids``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, tokens = TaskContext.get().partitionId(), 0, encoder(ranks, control=True)
        end = np.array([separator], tokens.dtype).tobytes()
        for batch in batches:
            ids, bounds = tokens.encode(batch.column(1))
            data, width = ids.tobytes(), ids.itemsize
            rows = [data[a:b] + end for a, b in zip((bounds[:-1] * width).tolist(), (bounds[1:] * width).tolist(), strict=True)]
            places = place + bounds + np.arange(len(bounds))
            place = int(places[-1])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), part, np.int32)), pa.array(places[:-1]), batch.column(0), pa.array(rows, pa.binary())], ["part", "place", "doc", "ids"])

    rows = docs.select(id_column, text_column)
    return stored(map_batches(rows, encode, f"part int, place long, doc {rows.schema[0].dataType.simpleString()}, ids binary"), "tokens")


def bases(totals: DataFrame) -> tuple[np.ndarray, int]:
    """Prefix sums of ``total`` over ``part``, and the sum of all. There is one row for each task of
    the first pass, of which Spark's driver keeps far more."""
    found = {r["part"]: r["total"] for r in totals.collect()}
    sums = np.zeros(max(found, default=-1) + 2, np.int64)
    np.cumsum([found.get(part, 0) for part in range(len(sums) - 1)], out=sums[1:])
    return sums[:-1], int(sums[-1])


def pack(docs: DataFrame, ranks: str, length: int = 1024, separator: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack documents into sequences of ``length`` ids; one row per piece of a document:

    - the id column, ``start`` (ids of the document before the piece), ``length``, ``doc_tokens``
      (all ids of the document, with the separator behind it),
    - ``sequence_id``, ``offset`` (where the piece lies in that sequence), and
    - ``ids``, the piece's token ids as unsigned 32-bit little-endian numbers.

    Each id lies in exactly one piece, and the pieces of a sequence leave no gap. A null or empty text
    has the separator alone. Repeated rows are packed each. An empty table gives no rows. Other
    columns of the input are not read and not returned. ``ranks`` is a tokenizer's file of ranks; an
    end-of-text token written out in a text becomes its one id, as the tokenizer does by default."""
    tokens = tokenized(docs, ranks, separator, id_column, text_column)
    dtype = id_type(ranks)
    base, _ = bases(tokens.groupBy("part").agg(F.sum(F.octet_length("ids")).alias("total")))
    base = base // dtype.itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), dtype) for x in batch.column(3)]
            size = np.fromiter(map(len, ids), np.int64, len(ids))
            begin = base[batch.column(0).to_numpy()] + batch.column(1).to_numpy()
            first, last = begin // length, (begin + size - 1) // length
            count = last - first + 1
            doc = np.repeat(np.arange(len(ids)), count)
            sequence = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + first[doc]
            start = np.maximum(sequence * length, begin[doc])
            end = np.minimum((sequence + 1) * length, (begin + size)[doc])
            pieces = [ids[d][a:b].astype("<u4").tobytes() for d, a, b in zip(doc.tolist(), (start - begin[doc]).tolist(), (end - begin[doc]).tolist(), strict=True)]
            columns = [start - begin[doc], end - start, size[doc], sequence, start - sequence * length]
            yield pa.RecordBatch.from_arrays([batch.column(2).take(pa.array(doc)), *map(pa.array, columns), pa.array(pieces, pa.binary())], [id_column, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return map_batches(tokens, cut, f"`{id_column}` {tokens.schema['doc'].dataType.simpleString()}, {PIECES}")
