"""Documents whose sets of word n-grams nearly coincide, by a blocked sparse matrix product.

The corpus is a matrix with a row per distinct set and a column per n-gram; the product with its own
transpose holds the overlap of every two documents. Only a small part of it can reach the required
similarity, and bounds that follow from the sizes of the sets find that part:

1. A document can miss only a known share of its partner's n-grams. So of a sample of columns, chosen by
   hash and the same for all, the two share one even among the few rarest of each document.
2. Documents that share such a column are compared over the whole sample, by bitmaps. Neither may miss more
   of the other's than that share, so those that have only a few n-grams in common part here.
3. The documents that remain linked form blocks. The product is computed block by block over all columns,
   and overlaps below the bound of the two sizes are discarded.

Equal sets are collapsed before, and each part of a block emits one label per document, so no list of
pairs arises.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscope.llm import words as W
from habitscope.llm.components import components
from habitscope.llm.store import map_batches, slices, stored

#: A cell of the sampled matrix: column, row, how many of the row's cells are too many for its rarest
#: ones, and how many rows have the column.
CELL = np.dtype([("column", "<u8"), ("row", "<u8"), ("spare", "<i4"), ("count", "<u4")])
PACKED = "bucket int, cells binary"
#: Cells that a task gathers before it sends them on (24 bytes each).
MOST_CELLS = 1 << 22
#: A column or block of more rows is computed in tiles: every two parts of about this many rows meet in one task.
TILE_ROWS = 1024
#: Bits that stand for a document's sampled columns. More columns than about a fifth of them fill the bitmap, and
#: it tells less: very long documents part only in the last step.
BITS = 1024
SHARED = "tile long, name long, misses int, columns binary"


def sets_of(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: the sorted distinct n-gram hashes of each, one after another, and the bounds of
    each text's. A text of fewer words than an n-gram has one, of all its words."""
    for lo, hi, data, offsets in W.text_groups(column):
        if len(data) > W.GROUP_BYTES:  # one long text
            hashes = next(filter(len, (W.long_shingles(data, width, W.LOWER_VALUES) for width in range(size, 0, -1))), np.zeros(0, np.uint64))
            hashes.sort()
            hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]]
            yield hashes, np.array([0, len(hashes)])
            continue
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        if len(data):
            starts, ends = W.runs(W.NOT_SPACE[data], offsets)
            words, row = W.ByteHashes(data, W.LOWER_VALUES).of(starts, ends), W.row_of(starts, offsets)
            hashes, first = W.shingles(words, row, size)
            found.append((hashes, row[first]))
            count = np.bincount(row, minlength=hi - lo)[row]
            for width in range(1, size):
                short = count == width
                hashes, first = W.shingles(words[short], row[short], width)
                found.append((hashes, row[short][first]))
        hashes, row = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        hashes, row = hashes[new], row[new]
        yield hashes, np.searchsorted(row, np.arange(hi - lo + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 63-bit name for each set, even; the lowest bit is free."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.concatenate([np.zeros(1, np.uint64), *map(W.mix, W.blocks(hashes))], out=sums)
    np.cumsum(sums, out=sums)
    size = np.diff(bounds).astype(np.uint64)
    return (W.mix(sums[bounds[1:]] - sums[bounds[:-1]] + size) >> np.uint64(2)) << np.uint64(1)


def packed(cells: np.ndarray, by: str, buckets: int) -> pa.RecordBatch:
    """The cells as one row per bucket of ``by``."""
    bucket = (W.mix(cells[by]) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cells, bucket = cells[order], bucket[order]
    some, first = np.unique(bucket, return_index=True)
    bounds = np.append(first, len(cells)).tolist()
    parts = [cells[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(parts, pa.binary())], ["bucket", "cells"])


def unpacked(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    return np.concatenate([np.zeros(0, CELL), *(np.frombuffer(x.as_py(), CELL) for batch in batches for x in batch.column(1))])


def sampled_cells(column: pa.Array, size: int, percent: int) -> Iterator[np.ndarray]:
    """The cells of the sampled columns, in parts. Two documents above the bound have 100 * overlap of at least
    ``percent`` * union, so one of n n-grams misses at most n * (1 - p) of them, and its partner at most
    n * (1 / p - 1) of its own. A document whose sampled n-grams outnumber both shares one with every
    partner. Documents with fewer take part in a second matrix as well, which has all columns."""
    p = percent / 100
    limit = np.uint64(min(1.0, 1.2 * (1 / p - p)) * (2**64 - 1) // 1)
    for hashes, bounds in sets_of(column, size):
        n, name = np.diff(bounds), signatures(hashes, bounds)
        sampled = W.per_row(hashes <= limit, bounds)
        missed = np.floor((1 - p) * n + 1e-9).astype(np.int64)
        few = sampled <= missed + np.floor((1 / p - 1) * n + 1e-9)
        for lo in range(0, len(hashes), W.GROUP_BYTES):
            part = hashes[lo:lo + W.GROUP_BYTES]
            row = W.row_of(np.arange(lo, lo + len(part)), bounds)
            for level, taken, have in ((0, part <= limit, sampled), (1, few[row], n)):
                cells = np.zeros(int(taken.sum()), CELL)
                own = row[taken]
                cells["column"] = part[taken] ^ np.uint64(level)
                cells["row"] = name[own] | np.uint64(level)
                cells["spare"] = (have - missed - 1)[own]
                yield cells


def linked_blocks(docs: DataFrame, size: int, percent: int, text_column: str) -> DataFrame:
    """Pairs of set names that connect all sets which may be similar (steps 1 and 2 above)."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting = [np.zeros(0, CELL)]
            for cells in sampled_cells(batch.column(0), size, percent):
                waiting.append(cells)
                if sum(map(len, waiting)) > MOST_CELLS:
                    yield packed(np.concatenate(waiting), "column", buckets)
                    waiting = waiting[:1]
            yield packed(np.concatenate(waiting), "column", buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = unpacked(batches)
        cells = cells[np.lexsort((cells["row"], cells["column"]))]
        new = np.ones(len(cells), bool)
        new[1:] = (cells["column"][1:] != cells["column"][:-1]) | (cells["row"][1:] != cells["row"][:-1])
        cells = cells[new]  # equal sets are one row
        _, back, counts = np.unique(cells["column"], return_inverse=True, return_counts=True)
        cells["count"] = counts[back]
        yield packed(cells[cells["count"] > 1], "row", buckets)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = unpacked(batches)
        cells = cells[np.lexsort((cells["column"], cells["count"], cells["row"]))]
        _, first, counts = np.unique(cells["row"], return_index=True, return_counts=True)
        rank = np.arange(len(cells)) - np.repeat(first, counts)
        # Cells that no other row has come first and are gone already.
        kept = np.flatnonzero(rank < np.repeat(counts, counts) - cells["spare"])
        row = np.repeat(np.arange(len(first)), counts)[kept]
        bits, bit = np.zeros((len(first), BITS // 64), np.uint64), (cells["column"] >> np.uint64(32)) % np.uint64(BITS)
        np.bitwise_or.at(bits, (np.repeat(np.arange(len(first)), counts), (bit // np.uint64(64)).astype(np.int64)), np.uint64(1) << bit % np.uint64(64))
        bitmaps, misses = pa.array([b.tobytes() for b in bits], pa.binary()), (counts - cells["spare"][first] - 1).astype(np.int32)
        for lo in range(0, len(kept), 50_000):
            own, at = cells[kept[lo:lo + 50_000]], row[lo:lo + 50_000]
            part, tile = tiles_of(own["column"], own["row"], own["count"])
            columns = [pa.array(tile.view(np.int64)), pa.array((own["row"] & ~np.uint64(1)).view(np.int64)[part]), pa.array(misses[at[part]]), bitmaps.take(pa.array(at[part]))]
            yield pa.RecordBatch.from_arrays(columns, ["tile", "name", "misses", "columns"])

    cells = map_batches(docs.select(text_column), sample, PACKED).repartition("bucket")
    cells = map_batches(map_batches(cells, count, PACKED).repartition("bucket"), rarest, SHARED)
    return linked(cells, alike)


def tiles_of(column: np.ndarray, row: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tiles that cells take part in, and the index of each one's cell. A column that few rows have is one
    tile; else every two parts of its rows are."""
    parts = -(-count.astype(np.int64) // TILE_ROWS)
    copies = np.maximum(parts - 1, 1)
    cell = np.repeat(np.arange(len(column)), copies)
    other = np.arange(len(cell)) - np.repeat(np.cumsum(copies) - copies, copies)
    own = (W.mix(row) % parts.astype(np.uint64)).astype(np.int64)[cell]
    other += (other >= own) & (parts[cell] > 1)
    pair = (np.minimum(own, other) << 32) + np.maximum(own, other)
    return cell, W.mix(column[cell] + W.mix(pair.astype(np.uint64)))


def linked(sets: DataFrame, label: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> DataFrame:
    """Links between the rows of each tile: the name of each row and of the one that ``label`` puts it to, given
    the columns and the allowed misses of all."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> pa.RecordBatch:
            own = label([np.frombuffer(columns, np.uint64) for _, columns in rows.values()], np.array([misses for misses, _ in rows.values()]))
            name, moved = np.array(list(rows), np.int64), np.flatnonzero(own != np.arange(len(own)))
            return pa.RecordBatch.from_arrays([pa.array(name[moved]), pa.array(name[own[moved]])], ["name", "group"])

        tile, rows = None, {}
        for batch in slices(batches, 500):
            for number, name, misses, columns in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if number != tile:
                    if len(rows) > 1:
                        yield close()
                    tile, rows = number, {}
                rows[name] = misses, columns
        if len(rows) > 1:
            yield close()

    return map_batches(sets.repartition("tile").sortWithinPartitions("tile"), multiply, "name long, group long")


def follow(rows: int, near: Callable[[int], np.ndarray]) -> np.ndarray:
    """For each row the first one that links lead to; ``near`` tells which rows one is linked to."""
    label = np.full(rows, -1)
    for first in range(rows):
        waiting = [first] if label[first] < 0 else []
        label[waiting] = first
        while waiting:
            new = np.flatnonzero(near(waiting.pop()) & (label < 0))
            label[new] = first
            waiting += new.tolist()
    return label


def alike(bitmaps: list[np.ndarray], misses: np.ndarray) -> np.ndarray:
    """Follow links between rows that may be similar: neither has more bits without the other than it may miss."""
    bits = np.stack(bitmaps)
    count = lambda missing: np.bitwise_count(missing).sum(axis=1)
    return follow(len(bits), lambda at: (count(bits & ~bits[at]) <= misses) & (count(bits[at] & ~bits) <= misses[at]))


def labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Follow links between the sets of a block. The overlaps of one row of the product are computed at a time."""
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    columns, cell = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(cell, kind="stable")
    rows, start = row[order], np.searchsorted(cell[order], np.arange(len(columns) + 1))
    count, bounds = np.diff(start), np.append(0, np.cumsum(size))

    def near(at: int) -> np.ndarray:
        own = cell[bounds[at]:bounds[at + 1]]
        own = own[count[own] > 1]
        n = count[own]
        places = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[own], n)
        overlap = np.bincount(rows[places], minlength=len(sets))
        return 100 * overlap >= percent * (size + size[at] - overlap)

    return follow(len(sets), near)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct n-grams of ``size`` words (A-Z read as a-z, split at ASCII white
    space), or all its words as one if there are fewer. Two documents are linked when their sets overlap
    by at least ``percent`` of the union; ``component_id`` is the smallest id that links lead to, its own
    included. A document without words (or null) has no set and no links. Repeated rows each get a row. A
    row whose id is null has the ids of the others in its group to offer but none itself. Other columns
    are not read and not returned."""
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(signatures(h, b), np.diff(b)) for h, b in sets_of(batch.column(1), size)]
            name, n = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(name.view(np.int64)), pa.array(n)], ["doc", "name", "n_shingles"])

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 500):
            found = [(signatures(h, b), [h[x:y].tobytes() for x, y in zip(b[:-1], b[1:], strict=True)]) for h, b in sets_of(part.column(1), size)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.concatenate([n for n, _ in found]).view(np.int64)), pa.array([s for _, own in found for s in own], pa.binary())], ["tiles", "name", "hashes"])

    rows = docs.select(id_column, text_column)
    kind = rows.schema[0].dataType.simpleString()
    named = stored(map_batches(rows, names, f"doc {kind}, name long, n_shingles long"), "names")
    blocks = components(linked_blocks(docs, size, percent, text_column))
    one = named.where("doc is not null").groupBy("name").agg(F.min("doc").alias("doc"))
    parts = blocks.groupBy("component").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    own = F.pmod(F.xxhash64("node"), "parts")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda k: (k != own) | (F.col("parts") == 1))
    tiles = F.transform(others, lambda k: F.xxhash64("component", F.least(k, own), F.greatest(k, own)))
    blocks = blocks.join(parts, "component").select("node", tiles.alias("tiles"))
    members = one.join(blocks, one["name"] == blocks["node"]).select("doc", "tiles")
    texts = rows.withColumnsRenamed({id_column: "doc", text_column: "text"}).join(members, "doc").select("tiles", "text")
    sets = map_batches(texts, full, "tiles array<long>, name long, hashes binary").select(F.explode("tiles").alias("tile"), "name", F.lit(0).alias("misses"), F.col("hashes").alias("columns"))
    links = components(linked(sets, lambda own, _: labels(own, percent)))
    grouped = links.select(F.col("node").alias("name"), F.col("component").alias("group"))

    group = F.when(F.col("n_shingles") > 0, F.coalesce("group", "name"))
    found = named.join(grouped, "name", "left").select("doc", "n_shingles", group.alias("group"))
    # Written first, so that the join below is free to divide the rows of one very large group.
    least = stored(found.where("group is not null").groupBy("group").agg(F.min("doc").alias("least")), "least")
    return found.join(least, "group", "left").select(F.col("doc").alias(id_column), "n_shingles", F.coalesce("least", "doc").alias("component_id"))


def keep_first(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, without those that have a near duplicate with a smaller id in
    their group (see ``near_duplicates``). Rows that share an id stay or go together; rows with a null id stay."""
    found = near_duplicates(docs, size, percent, id_column, text_column)
    gone = found.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return docs.join(gone, id_column, "left_anti").select(*docs.columns)
