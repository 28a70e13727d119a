"""Removing byte strings that occur earlier in the corpus, with distributed suffix arrays.

Equal strings must meet in one task before their suffixes can be sorted. Each string of the required
length has an anchor, its smallest hashed part; equal strings have equal anchors at equal places. So
neighbouring strings with the same anchor travel as one stretch, keyed by the anchor:

1. Stretches are matched as wholes. All but the earliest of equal ones are repeats.
2. Where different stretches share an anchor, the suffixes in them are put in order by two-stage sorting:
   only suffixes smaller than their successors are sorted directly, scans over the buckets of first bytes
   induce the rest. Neighbours with a common prefix of the required length are repeats of the earliest.
3. Each document's repeats are joined with its text and cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscope.llm import words as W
from habitscope.llm.store import map_batches, slices, stored

#: Bytes of an anchor.
ANCHOR = 32
LAST = (1 << 63) - 1
FIELDS = {"key": "<u8", "stretch": "<u8", "doc": "<i8", "start": "<i8", "count": "<i2"}
PACKED = "bucket int, " + ", ".join(f"{name} binary" for name in FIELDS)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, hash of all bytes, first string's start and number of strings of each stretch."""
    strings = len(data) - length + 1
    if strings <= 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    hashes = W.ByteHashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    parts = hashes.of(places, places + ANCHOR)
    bits = np.uint64(max(24, len(data).bit_length()))
    least = (parts >> bits << bits) | places.astype(np.uint64)  # of equal parts the first wins
    left, reach = length - ANCHOR, 1
    while left:
        step = min(left, reach)
        least = np.minimum(least[:-step], least[step:])
        left, reach = left - step, reach + step
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = row[:strings] == row[length - 1:]
    turn = (anchor[1:] != anchor[:-1]) | (row[1:strings] != row[:strings - 1])
    first = np.flatnonzero(whole & np.append(True, turn | ~whole[:-1]))
    last = np.flatnonzero(whole & np.append(turn | ~whole[1:], True))
    own = hashes.of(first, last + length) ^ W.mix((anchor[first] - first).astype(np.uint64))
    return parts[anchor[first]], own, first, last - first + 1


def long_stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The same for one text of any length, piece by piece. The last stretch of a piece may go on: the next
    piece begins with it."""
    found, at = [], 0
    while True:
        piece = data[at:at + W.GROUP_BYTES]
        key, own, first, count = stretches(piece, np.array([0, len(piece)]), length)
        if at + len(piece) == len(data):
            found.append((key, own, first + at, count))
            return tuple(map(np.concatenate, zip(*found, strict=True)))
        found.append((key[:-1], own[:-1], first[:-1] + at, count[:-1]))
        at += int(first[-1])


def packed(cells: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    """Stretches by bucket of their anchor. One that equals an earlier one here is known to be a repeat: it
    goes to a bucket of its document, with its count negated, so that no anchor fills a bucket."""
    order = np.lexsort((cells["start"], cells["doc"], cells["stretch"], cells["key"]))
    cells = {name: values[order] for name, values in cells.items()}
    again = np.zeros(len(order), bool)
    again[1:] = (cells["key"][1:] == cells["key"][:-1]) & (cells["stretch"][1:] == cells["stretch"][:-1])
    cells["count"] = np.where(again, -cells["count"], cells["count"])
    by = np.where(again, W.mix(cells["doc"].astype(np.uint64)), cells["key"])
    bucket = (by % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    some, first = np.unique(bucket[order], return_index=True)
    bounds = np.append(first, len(order)).tolist()
    columns = [[values[order[a:b]].astype(FIELDS[name]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] for name, values in cells.items()]
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["bucket", *FIELDS])


def suffix_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The places that ``wanted`` marks in ``text``, in the order of the suffixes that start there, as far as
    their first ``depth`` bytes tell."""
    size = len(text)
    text = np.append(text, np.zeros(depth + 16, np.uint8))
    # A suffix compares to its successor as its first byte does to the next different one; the text's end is
    # smaller than any byte.
    ended = np.append(text[:size].astype(np.int16), -1)
    change = np.flatnonzero(ended[:-1] != ended[1:])
    end = change[np.searchsorted(change, np.arange(size))]
    rising = ended[end] < ended[end + 1]
    direct = np.flatnonzero(rising)
    # A falling suffix follows from its successors up to the next rising one; those are needed too.
    until = np.append(direct, size - 1)[np.searchsorted(direct, np.flatnonzero(wanted))]
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, np.flatnonzero(wanted), 1)
    np.add.at(edge, until + 1, -1)
    needed = np.cumsum(edge[:-1]) > 0

    eight = np.lib.stride_tricks.sliding_window_view(text, 8)
    direct = direct[needed[direct]]
    rank, open_ = np.zeros(len(direct), np.int64), np.arange(len(direct))
    for at in range(0, depth, 8):
        word = np.ascontiguousarray(eight[direct[open_] + at]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((word, rank[open_]))
        places, word, group = open_[order], word[order], rank[open_][order]
        new = np.append(True, (group[1:] != group[:-1]) | (word[1:] != word[:-1])) if len(order) else np.zeros(0, bool)
        # The new rank is the old one and the number of suffixes of the same group that come before.
        index = np.arange(len(order))
        begin = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1])[:len(order)], index, 0))
        rank[places] = group + np.maximum.accumulate(np.where(new, index, 0)) - begin
        tied = ~new | np.append(~new[1:], False)[:len(order)]
        open_ = places[tied]
        if not len(open_):
            break
    direct = direct[np.argsort(rank, kind="stable")]

    first = text[direct]
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if size and needed[size - 1]:
        induced[text[size - 1]].append(np.array([size - 1]))
    out = []
    for byte in range(256):
        fresh = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(fresh):
            bucket.append(fresh)
            before = fresh[fresh > 0] - 1
            fresh = before[needed[before] & ~rising[before] & (text[before] == byte)]
        bucket.append(direct[first == byte])
        bucket = np.concatenate(bucket)
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[needed[before] & ~rising[before] & (text[before] > byte)]
        if len(before):
            initial = text[before]
            order = np.argsort(initial, kind="stable")
            some, at = np.unique(initial[order], return_index=True)
            for value, places in zip(some.tolist(), np.split(before[order], at[1:]), strict=True):
                induced[value].append(places)
    found = np.concatenate(out)
    return found[wanted[found]]


def repeated_strings(contexts: bytes, doc: np.ndarray, start: np.ndarray, count: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, start, count) of the runs of strings in the contexts, one after another, that occur earlier."""
    text = np.frombuffer(contexts, np.uint8)
    begin = np.cumsum(count + length - 1) - (count + length - 1)
    context = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(context)) - np.repeat(np.cumsum(count) - count, count)
    wanted = np.zeros(len(text), bool)
    string_of = np.zeros(len(text), np.int64)
    wanted[begin[context] + within] = True
    string_of[begin[context] + within] = np.arange(len(context))
    order = suffix_order(text, wanted, length)

    # Neighbours whose common prefix has the full length.
    eight = np.lib.stride_tricks.sliding_window_view(text, 8)
    same = np.arange(1, len(order))
    for at in [*range(0, length - 8, 8), length - 8]:
        same = same[(eight[order[same] + at] == eight[order[same - 1] + at]).all(axis=1)]
    group = np.ones(len(order), np.int64)
    group[same] = 0
    string = string_of[order]
    group, at, own = np.cumsum(group), (start[context] + within)[string], doc[context[string]]
    ranked = np.lexsort((at, own, group))
    again = np.zeros(len(order), bool)
    again[string[ranked[1:]]] = group[ranked[1:]] == group[ranked[:-1]]

    first = again & ~np.append(False, again[:-1] & (context[1:] == context[:-1]))
    last = again & ~np.append(again[1:] & (context[1:] == context[:-1]), False)
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    return doc[context[first]], start[context[first]] + within[first], last - first + 1


def find_repeats(texts: DataFrame, length: int) -> DataFrame:
    """``doc``, ``start`` and ``count``: runs of strings of ``length`` bytes that occur earlier. ``texts`` has
    ``doc`` and ``text``."""
    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            doc, found = batch.column(0).to_numpy(), []
            for lo, _, data, offsets in W.text_groups(batch.column(1)):
                key, own, first, count = long_stretches(data, length) if len(data) > W.GROUP_BYTES else stretches(data, offsets, length)
                row = W.row_of(first, offsets)
                found.append((key, own, doc[lo + row], first - offsets[row], count))
            if found:
                yield packed(dict(zip(FIELDS, map(np.concatenate, zip(*found, strict=True)), strict=True)), buckets)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        cells = {name: np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_py(), kind) for b in batches for x in b.column(k))]) for k, (name, kind) in enumerate(FIELDS.items(), 1)}
        known = cells["count"] < 0
        done = {name: values[known] for name, values in cells.items()}
        cells = {name: values[~known] for name, values in cells.items()}
        order = np.lexsort((cells["start"], cells["doc"], cells["stretch"], cells["key"]))
        cells = {name: values[order] for name, values in cells.items()}
        key_turn, turn = np.ones(len(order), bool), np.ones(len(order), bool)
        key_turn[1:] = cells["key"][1:] != cells["key"][:-1]
        turn[1:] = key_turn[1:] | (cells["stretch"][1:] != cells["stretch"][:-1])
        anchor = np.cumsum(key_turn) - 1
        several = turn & (np.bincount(anchor[turn], minlength=1)[anchor] > 1 if len(order) else turn)
        told = several | ~turn
        doc, start, count = (np.concatenate([done[name], cells[name][told]]) for name in ("doc", "start", "count"))
        key = pa.array(np.append(np.zeros(len(done["key"]), np.uint64), cells["key"][told]).view(np.int64), mask=np.append(np.ones(len(done["key"]), bool), ~several[told]))
        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(np.abs(count).astype(np.int32)), key], ["doc", "start", "count", "key"])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            rows = []
            for doc, text, open_ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text.encode()
                rows += [(s["key"], doc, s["start"], s["count"], text[s["start"]:s["start"] + s["count"] + length - 1]) for s in open_]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["key", "doc", "start", "count", "bytes"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return
        rows = pa.Table.from_batches(batches).sort_by("key")
        key, size = rows.column(0).to_numpy(), np.cumsum(rows.column(3).to_numpy().astype(np.int64) + length - 1)
        turns, lo = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key)), 0
        while lo < len(key):  # whole anchors, about a megabyte at a time
            full = np.searchsorted(size, (size[lo - 1] if lo else 0) + W.GROUP_BYTES)
            hi = int(turns[min(np.searchsorted(turns, max(full, lo + 1)), len(turns) - 1)])
            part = rows.slice(lo, hi - lo)
            doc, start, count = repeated_strings(b"".join(part.column(4).to_pylist()), *(part.column(k).to_numpy().astype(np.int64) for k in (1, 2, 3)), length)
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(count.astype(np.int32))], ["doc", "start", "count"])
            lo = hi

    cells = map_batches(texts, cut, PACKED).repartition("bucket")
    matched = stored(map_batches(cells, match, "doc long, start long, count int, key long"), "stretches")
    open_ = matched.where("key is not null").groupBy("doc").agg(F.collect_list(F.struct("key", "start", "count")).alias("open"))
    rows = map_batches(texts.join(open_, "doc").select("doc", "text", "open"), contexts, "key long, doc long, start long, count int, bytes binary")
    rest = map_batches(rows.repartition("key"), sort, "doc long, start long, count int")
    return matched.where("key is null").drop("key").unionByName(rest)


def remove_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut out every byte that lies in a string of ``length`` bytes (at least 40) of UTF-8 which also starts
    earlier: in a document with a smaller id, or further ahead in the same one. Overlaps count, and strings
    never run from one document into the next.

    One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs cut out) and ``kept``, the
    bytes that are left, in which a character may be cut. A null text is empty. A null id counts as the largest.
    Ids are expected to be unique: rows that share one are taken for the same document, and what repeats in
    one of them is cut out of all. Other columns are not read and not returned."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                text, at, kept, removed, spans = text.encode(), 0, [], 0, 0
                end = -1
                for s in sorted((s["start"], s["start"] + s["count"] + length - 1) for s in found or ()):
                    begin, stop = s[0], min(s[1], len(text))
                    if begin >= len(text):
                        break
                    if begin > end:
                        kept.append(text[at:begin])
                        spans += 1
                        removed += stop - begin
                    else:
                        removed += max(0, stop - end)
                    at = end = max(end, stop)
                rows.append((len(text), removed, spans, b"".join([*kept, text[at:]])))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("doc"), F.coalesce(text_column, F.lit("")).alias("text"))
    repeats = find_repeats(texts, length).groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("found"))
    out = map_batches(texts.join(repeats, "doc", "left").select("doc", "text", "found"), cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.select(F.nullif("doc", F.lit(LAST)).alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")
