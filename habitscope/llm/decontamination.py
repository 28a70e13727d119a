"""Finding benchmark items in a corpus by a prefix-filtered set join.

Every run of ten words of an item is a window. A document can hold a window only if it holds all of
its shingles, so one is enough to find the candidates: the rarest, by counts over the whole corpus.
Its place says where in the document the window would have to begin and end. Then the words are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscope.llm import words as W
from habitscope.llm.store import map_batches, stored

SHINGLE = 3
#: Items are joined in blocks of about this many words, one of which every task holds in memory. A
#: larger benchmark takes more blocks, each with a pass over the corpus of its own.
BLOCK_WORDS = 1 << 20


def group_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each word (letters and digits, A-Z read as a-z) of a group of texts."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts, ends = W.runs(W.ALPHANUMERIC[data], offsets)
    return W.ByteHashes(data, W.LOWER_VALUES).of(starts, ends), W.row_of(starts, offsets)


@dataclass
class Windows:
    """The windows of a block of items, and the shingle by which each is looked up."""

    words: np.ndarray  # one row per window; shorter windows are filled up with zeros
    size: np.ndarray
    item: np.ndarray  # index into names
    names: list[str]
    keys: np.ndarray = None  # of the lookup shingles, sorted
    window: np.ndarray = None  # the window of each key
    offset: np.ndarray = None  # words before the shingle in the window

    def shingles(self) -> Iterator[tuple[int, np.ndarray]]:
        """(place, hashes) of the shingles of all windows; a window of under three words is one."""
        for at in range(self.words.shape[1]):
            width = np.minimum(SHINGLE, self.size)
            hashes = np.zeros(len(self.size), np.uint64)
            for w in np.unique(width):
                fits = np.flatnonzero((width == w) & (at + w <= self.size))
                if len(fits):
                    block = self.words[fits, at:at + w]
                    hashes[fits] = W.shingles(block.ravel(), np.repeat(np.arange(len(fits)), w), int(w))[0]
            yield at, hashes

    def look_up_by(self, known: np.ndarray, counts: np.ndarray) -> None:
        """Choose each window's rarest shingle, given how often the corpus has each."""
        best, self.offset = np.full(len(self.size), np.iinfo(np.int64).max), np.zeros(len(self.size), np.int64)
        keys = np.zeros(len(self.size), np.uint64)
        for at, hashes in self.shingles():
            fits = at + np.minimum(SHINGLE, self.size) <= self.size
            count = counts[np.searchsorted(known, hashes).clip(max=max(len(known) - 1, 0))]
            better = fits & (count < best)
            best[better], self.offset[better], keys[better] = count[better], at, hashes[better]
        self.window = np.argsort(keys, kind="stable")
        self.keys, self.offset = keys[self.window], self.offset[self.window]


def windows_of(items: list[tuple[str, str]], window: int) -> Windows:
    found = [(np.zeros((0, window), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for lo, _, data, offsets in W.text_groups(pa.array([text for _, text in items], pa.string())) if items else ():
        words, row = group_words(data, offsets)
        for r, at, count in zip(*np.unique(row, return_index=True, return_counts=True), strict=True):
            width = min(window, count)
            runs = np.lib.stride_tricks.sliding_window_view(words[at:at + count], width)
            found.append((np.pad(runs, ((0, 0), (0, window - width))), np.full(len(runs), width), np.full(len(runs), lo + r)))
    return Windows(*map(np.concatenate, zip(*found, strict=True)), [name for name, _ in items])


def blocks_of(docs: DataFrame, benchmark: DataFrame, window: int, text_column: str, item_column: str) -> Iterator[Windows]:
    """The windows of all items, block by block, ready to be looked up in ``docs``. At least one block,
    even of an empty benchmark."""
    def ready() -> Windows:
        block = windows_of(items, window)
        if len(block.size):
            block.look_up_by(*shingle_counts(docs, text_column, block))
        return block

    items, size = [], 0
    for row in benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")), text_column).toLocalIterator():
        items.append((row[0], row[1] or ""))
        size += len(items[-1][1]) // 5
        if size > BLOCK_WORDS:
            yield ready()
            items, size = [], 0
    yield ready()


def shingle_counts(docs: DataFrame, text_column: str, block: Windows) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a block's items, sorted, and how often the corpus has each."""
    known = np.unique(np.concatenate([np.zeros(1, np.uint64), *(hashes for _, hashes in block.shingles())]))
    widths = np.unique(np.minimum(block.size, SHINGLE)).tolist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, _, data, offsets in W.text_groups(batch.column(0)):
                words, row = group_words(data, offsets)
                for width in widths:
                    hashes, _ = W.shingles(words, row, width)
                    at = np.searchsorted(known, hashes).clip(max=len(known) - 1)
                    counts += np.bincount(at[known[at] == hashes], minlength=len(known))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["shingle", "n"])

    counts = np.zeros(len(known), np.int64)
    for r in map_batches(docs.select(text_column), count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r["shingle"]] = r["n"]
    return known, counts


def occurrences(block: Windows, words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, window) of every place where a window of the block occurs."""
    places, windows = [], []
    for width in np.unique(np.minimum(block.size, SHINGLE)).tolist():
        hashes, at = W.shingles(words, row, width)
        first = np.searchsorted(block.keys, hashes)
        hit = np.flatnonzero(block.keys[first.clip(max=len(block.keys) - 1)] == hashes)
        first, last = first[hit], np.searchsorted(block.keys, hashes[hit], "right")
        count = last - first
        key = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        window, begin = block.window[key], np.repeat(at[hit], count) - block.offset[key]
        end = begin + block.size[window]
        inside = (begin >= 0) & (end <= len(words)) & (np.minimum(block.size[window], SHINGLE) == width)
        window, begin, end = window[inside], begin[inside], end[inside]
        same = row[begin] == row[end - 1]
        window, begin = window[same], begin[same]
        for k in range(block.words.shape[1]):
            fits = k >= block.size[window]
            same = fits | (words[np.minimum(begin + k, len(words) - 1)] == block.words[window, k])
            window, begin = window[same], begin[same]
        places.append(begin)
        windows.append(window)
    return np.concatenate(places), np.concatenate(windows)


def search(column: pa.Array, block: Windows) -> Iterator[tuple[int, np.ndarray, set[str]]]:
    """For each text: how many words it has, which of them lie in a window of the block, and the items
    whose windows occur."""
    for lo, hi, data, offsets in W.text_groups(column):
        words, row = group_words(data, offsets)
        first = np.searchsorted(row, np.arange(hi - lo + 1)).tolist()
        edges, items = np.zeros(len(words) + 1, np.int64), [set() for _ in range(lo, hi)]
        if len(words) and len(block.size):
            begin, window = occurrences(block, words, row)
            np.add.at(edges, begin, 1)
            np.add.at(edges, begin + block.size[window], -1)
            for r, item in np.unique(np.stack([row[begin], block.item[window]]), axis=1).T.tolist():
                items[r].add(block.names[item])
        inside = np.cumsum(edges[:-1]) > 0
        yield from ((b - a, np.flatnonzero(inside[a:b]), found) for a, b, found in zip(first[:-1], first[1:], items, strict=True))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside an occurrence of ``window``
    consecutive words of an item), ``items`` (ids of those items as sorted strings) and ``contaminated``.

    An item of fewer words is one window; an item without words has none. A null text has no words.
    Repeated documents each get a row; items that share an id count as one. Other columns are not read
    and not returned."""
    def add(block: Windows, found: DataFrame) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                new = [pa.array([], field.type) for field in list(batch.schema)[2:]]
                if batch.num_rows:
                    n_words, hit, items = zip(*search(batch.column(1), block), strict=True)
                    hit = [np.union1d(old, own) if old else own for old, own in zip(batch.column(3).to_pylist(), hit, strict=True)]
                    items = [sorted(own.union(old)) for old, own in zip(batch.column(4).to_pylist(), items, strict=True)]
                    new = [pa.array(n_words, pa.int64()), pa.array(hit, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *new], batch.schema.names)

        return map_batches(found, find, found.schema)

    found = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<long>").alias("hit"), F.array().cast("array<string>").alias("items"))
    for k, block in enumerate(blocks_of(docs, benchmark, window, text_column, item_column)):
        found = add(block, stored(found, "contamination") if k else found)
    return found.select(F.col("doc").alias(id_column), "n_words", F.size("hit").cast("long").alias("n_hit"), "items", (F.size("hit") > 0).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The documents in which no window of an item occurs, with all their columns."""
    at = docs.columns.index(text_column)

    def without(block: Windows, kept: DataFrame) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not len(hit) for _, hit, _ in search(batch.column(at), block)], pa.bool_()))

        return map_batches(kept, keep, docs.schema)

    kept = docs
    for k, block in enumerate(blocks_of(docs, benchmark, window, text_column, item_column)):
        kept = without(block, stored(kept, "clean") if k else kept)
    return kept
