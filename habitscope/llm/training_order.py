"""Writing token sequences in the order in which training reads them.

A keyed Feistel network permutes the sequence numbers, so the place of every sequence in the shuffled
order follows from its number and the key alone. Sequences then go to shards by ranges of places. A
shard is a plain file in which all sequences have the same size, so a stopped run seeks to any slot and
reads on from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscope.llm.binary_files import new_file, qualified, read_range
from habitscope.llm.packing import bases
from habitscope.llm.store import map_batches, slices, stored
from habitscope.llm.tokenizer import encoder
from habitscope.llm.words import mix

ROUNDS = 4


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 .. size - 1, chosen by ``key``. The network permutes a range of at most four
    times the size; numbers that land beyond the size go through it again until they are within."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 64)) * np.uint64(ROUNDS + 1))
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def sequences(docs: DataFrame, ranks: str, length: int, separator: int, id_column: str, text_column: str) -> DataFrame:
    """Stored sequences of ``length`` ids: ``part``, ``number`` there, ``ids`` and ``doc_ids``, the
    documents in it. A partition's last sequence is filled up with separators."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, tokens = TaskContext.get().partitionId(), 0, encoder(ranks)
        rest, owners = np.zeros(0, tokens.dtype), np.zeros(0, np.int64)
        names = []

        def take(count: int) -> pa.RecordBatch:
            nonlocal rest, owners, number, names
            size = count * length
            ids, own = rest[:size].reshape(count, length), owners[:size].reshape(count, length)
            lists = [[names[k] for k in range(a, b + 1)] for a, b in zip(own[:, 0].tolist(), own[:, -1].tolist(), strict=True)]
            rest, owners = rest[size:], owners[size:]
            gone = int(owners[0]) if len(owners) else len(names)
            names, owners = names[gone:], owners - gone
            number += count
            return pa.RecordBatch.from_arrays([pa.array(np.full(count, part, np.int32)), pa.array(np.arange(number - count, number)), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(lists, pa.list_(kind))], ["part", "number", "ids", "doc_ids"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for lo in range(0, batch.num_rows, 1000):
                piece = batch.slice(lo, 1000)
                ids, bounds = tokens.encode(piece.column(1))
                owners = np.concatenate([owners, np.repeat(np.arange(piece.num_rows) + len(names), np.diff(bounds) + 1)])
                names += piece.column(0).to_pylist()
                rest = np.concatenate([rest, np.insert(ids, bounds[1:], separator).astype(tokens.dtype)])
                if len(rest) >= length:
                    yield take(len(rest) // length)
        if missing := -len(rest) % length:
            rest = np.append(rest, np.full(missing, separator, tokens.dtype))
            owners = np.append(owners, np.full(missing, owners[-1]))
            yield take(1)

    rows = docs.select(id_column, text_column)
    return stored(map_batches(rows, cut, f"part int, number long, ids binary, doc_ids array<{rows.schema[0].dataType.simpleString()}>"), "sequences", level=9)


def by_shard(rows: DataFrame, shards: int) -> DataFrame:
    """Deal rows out by ranges of shards, in order of their slots. Slots have no gaps, so the ranges are
    equal without a look at the rows. A task gets eight shards at most, or fewer while there are tasks to spare."""
    tasks = max(1, min(shards, max(-(-shards // 8), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))))
    return rows.repartitionById(tasks, F.floor(F.col("shard") * tasks / max(shards, 1)).cast("int")).sortWithinPartitions("slot")


def training_order(docs: DataFrame, ranks: str, key: int, length: int = 1024, shard_sequences: int = 8192, separator: int = 50256, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All documents as sequences of ``length`` token ids in a shuffled order fixed by ``key``:
    ``slot`` (gapless from 0), ``shard`` (``slot // shard_sequences``), ``doc_ids`` (the documents in the
    sequence, in order) and ``ids`` (little-endian numbers of a fixed width). The rows of a shard lie
    together, in order of their slots.

    A null or empty text adds its separator alone. Repeated rows are all written. An empty table gives
    no rows. Other columns of the input are not read and not returned."""
    found = sequences(docs, ranks, length, separator, id_column, text_column)
    base, size = bases(found.groupBy("part").agg(F.count("*").alias("total")))

    columns = f"shard long, slot long, doc_ids {found.schema['doc_ids'].dataType.simpleString()}, ids binary"

    # The ids of all documents are shuffled here, so they travel compressed.
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            slots = permuted(base[batch.column(0).to_numpy()] + batch.column(1).to_numpy(), size, key)
            packed = pa.array([packer.compress(ids.as_buffer()) for ids in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(slots // shard_sequences), pa.array(slots), batch.column(3), packed], ["shard", "slot", "doc_ids", "ids"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in slices(batches, 1000):
            ids = pa.array([unpacker.decompress(packed.as_buffer()) for packed in batch.column(3)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], ids], batch.schema.names)

    return map_batches(by_shard(map_batches(found, place, columns), -(-size // shard_sequences)), unpack, columns)


def shard_file(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write the result of ``training_order`` to ``path``, a new folder: the ids of each shard as one
    plain file ``shard-<number>.bin``, in which every sequence takes the same number of bytes, and a
    table ``slots`` that tells which documents each sequence holds.

    Without Spark, a training run finds the sequence of a slot at byte
    ``slot % shard_sequences * length * width`` of its shard's file, and reads on from there."""
    folder = qualified(ordered.sparkSession, path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in runs_of(batch, np.diff(batch.column(0).to_numpy()) != 0))
        for shard, own in groupby(parts, lambda part: part.column(0)[0].as_py()):
            with new_file(shard_file(folder, shard)) as out:
                place = 0
                for part in own:
                    sizes = pc.binary_length(part.column(3)).cast(pa.int64())
                    for ids in part.column(3):
                        out.write(ids.as_buffer())
                    places = pa.array(np.arange(place, place + part.num_rows))
                    yield pa.RecordBatch.from_arrays([*part.columns[:3], places, sizes], ["shard", "slot", "doc_ids", "place", "stride"])
                    place += part.num_rows

    kind = ordered.schema["doc_ids"].dataType.simpleString()
    rows = ordered.select("shard", "slot", "doc_ids", "ids")
    map_batches(rows, write, f"shard long, slot long, doc_ids {kind}, place long, stride long").write.parquet(f"{path}/slots")


def runs_of(batch: pa.RecordBatch, breaks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, cut behind each row for which ``breaks`` is true."""
    for lo, hi in pairwise([0, *(np.flatnonzero(breaks) + 1).tolist(), batch.num_rows]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def read_from(spark: SparkSession, path: str, slot: int = 0) -> DataFrame:
    """The sequences from ``slot`` on, in order, as a resumed run needs them: the columns of
    ``training_order``. Shards before it are not opened, and in its own shard reading begins at its place."""
    folder = qualified(spark, path)
    rows = spark.read.parquet(f"{path}/slots").where(F.col("slot") >= slot)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            shards, slots = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for part in runs_of(batch, (np.diff(shards) != 0) | (np.diff(slots) != 1)):
                shard, place, stride = (part.column(k)[0].as_py() for k in (0, 3, 4))
                data = read_range(shard_file(folder, shard), place * stride, part.num_rows * stride)
                ids = pa.array([data[at:at + stride] for at in range(0, len(data), stride)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:3], ids], ["shard", "slot", "doc_ids", "ids"])

    last = rows.agg(F.max("shard")).first()[0]
    ordered = by_shard(rows.select("shard", "slot", "doc_ids", "place", "stride"), 0 if last is None else last + 1)
    return map_batches(ordered, read, f"shard long, slot long, doc_ids {rows.schema['doc_ids'].dataType.simpleString()}, ids binary")
