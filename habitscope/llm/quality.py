"""Rule-based quality filter built on how well a text compresses.

Repetitive text compresses far better than prose, and random characters compress far worse. The
filter compresses each whole text, and long texts also in fixed chunks, with zstandard, and holds
every ratio against a band for its length. Counts of words, symbols and repeats come with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from habitscope.llm import words as W
from habitscope.llm.store import map_batches

#: (length in bytes, lowest ratio, lowest ratio with many symbols, highest ratio) of compressed to plain size;
#: between two lengths the limits run straight over the logarithm of the length. Shorter texts are not judged.
#: The lowest ratios lie under those of real prose, technical manuals included, which repeat their terms. Where
#: many symbols stand among the words, as filler does, a text has to be as varied as plain prose. The highest
#: only stop random characters, since prose varies far more upwards, by language and subject.
BANDS = (
    (200, 0.45, 0.507, 0.98), (300, 0.44, 0.562, 0.93), (500, 0.42, 0.510, 0.86), (700, 0.39, 0.515, 0.80), (1000, 0.34, 0.489, 0.74), (1500, 0.31, 0.472, 0.74),
    (2000, 0.29, 0.457, 0.73), (3000, 0.26, 0.453, 0.73), (5000, 0.23, 0.434, 0.72), (8000, 0.22, 0.422, 0.72), (12_000, 0.21, 0.412, 0.71), (20_000, 0.20, 0.405, 0.71),
    (50_000, 0.17, 0.387, 0.70),
)
#: Symbols are many when there are more than this many to a character in words.
MANY_SYMBOLS = 0.09
#: Texts longer than this many bytes are also judged chunk by chunk.
CHUNK_BYTES = 4096
#: A long text fails when more than this share of its chunks lies outside the band.
MAX_BAD_CHUNKS = 0.25
LEVEL = 3

_LENGTHS = np.log([size for size, *_ in BANDS])
_LOWEST, _LOWEST_WITH_SYMBOLS, _HIGHEST = ([band[k] for band in BANDS] for k in (1, 2, 3))
SYMBOLS = W.byte_class(b"#*$%&|<>")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, bad_chunks double, base_failed boolean, kept boolean"


def in_band(text: memoryview, ratio: float, symbols: bool) -> bool:
    """Whether a text's ratio fits its length. Characters of several bytes compress better without being
    repetitive, so the lower limit is one for characters, not bytes."""
    size = len(text)
    if size < BANDS[0][0]:
        return True
    at, characters = np.log(size), sum(np.count_nonzero((block & 0xC0) != 0x80) for block in W.blocks(np.frombuffer(text, np.uint8)))
    return bool(np.interp(at, _LENGTHS, _LOWEST_WITH_SYMBOLS if symbols else _LOWEST) * characters / size <= ratio <= np.interp(at, _LENGTHS, _HIGHEST))


def compression(text: memoryview, codec: zstandard.ZstdCompressor, symbols: bool = False) -> tuple[float, float, bool]:
    """The ratio of the whole text, the share of its chunks outside their band, and the verdict."""
    size = len(text)
    if not size:
        return 0.0, 0.0, True
    ratio = len(codec.compress(text)) / size
    bad = 0.0
    if size > CHUNK_BYTES:
        chunks = [text[i:i + CHUNK_BYTES] for i in range(0, size, CHUNK_BYTES)]
        bad = sum(not in_band(c, len(codec.compress(c)) / len(c), symbols) for c in chunks) / len(chunks)
    return ratio, bad, in_band(text, ratio, symbols) and bad <= MAX_BAD_CHUNKS


def _counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    rows = len(offsets) - 1
    in_word = data.size and W.NOT_SPACE[data]
    if not data.size:
        return [np.zeros(rows, np.int64)] * 5
    hashes = W.ByteHashes(data)
    starts, ends = W.runs(in_word, offsets)
    row = W.row_of(starts, offsets)
    code_points = in_word & ((data & 0xC0) != 0x80)

    # Lines with a word that repeat an earlier line of their text.
    line_start, line_end = W.runs(data != 10, offsets)
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    line_row = W.row_of(line_start, offsets)
    own = W.mix(np.arange(rows, dtype=np.uint64) + np.uint64(1))
    _, later = W.repeated(hashes.of(line_start, line_end) ^ own[line_row])

    # Words inside any three-word window that the text has more than once.
    windows, first = W.shingles(hashes.of(starts, ends), row, 3)
    again, _ = W.repeated(windows ^ own[row[first]])
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[first[again] + k] = True

    count = lambda which: np.bincount(which, minlength=rows)
    return [count(row), W.per_row(code_points, offsets), W.per_row(SYMBOLS[data], offsets), count(line_row[later]), count(row[covered])]


def _long_counts(data: np.ndarray) -> list[np.ndarray]:
    """The same counts for one text of any length, in a few bytes of memory for each of its own."""
    lines = np.concatenate([line[filled] for line, filled in W.long_runs(data, ~W.byte_class(b"\n"))])
    later = len(lines) - len(np.unique(lines))
    del lines
    characters = sum(np.count_nonzero(W.NOT_SPACE[block] & ((block & 0xC0) != 0x80)) for block in W.blocks(data))
    symbols = sum(np.count_nonzero(SYMBOLS[block]) for block in W.blocks(data))

    windows = W.long_shingles(data, 3)
    words = len(windows) + 2 if len(windows) else len(W.long_shingles(data, 1))
    ordered = np.sort(windows)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    del ordered
    covered = np.zeros(words, bool)
    if len(again):
        hit = np.concatenate([again[np.minimum(np.searchsorted(again, block), len(again) - 1)] == block for block in W.blocks(windows)])
        for k in range(3):
            covered[k:k + len(hit)] |= hit
    return [np.array([n], np.int64) for n in (words, characters, symbols, later, np.count_nonzero(covered))]


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """All measures and the verdict for each text of a string column."""
    codec = zstandard.ZstdCompressor(level=LEVEL)
    counts, ratios = [], []
    for _, _, data, offsets in W.text_groups(column):
        counts.append(_long_counts(data) if len(data) > W.GROUP_BYTES else _counts(data, offsets))
        view = memoryview(data)
        _, characters, symbols, *_ = counts[-1]
        many = (symbols > MANY_SYMBOLS * characters).tolist()
        ratios += [compression(view[a:b], codec, rich) for a, b, rich in zip(offsets[:-1].tolist(), offsets[1:].tolist(), many, strict=True)]
    out = {name: np.concatenate([c[k] for c in counts]) if counts else np.zeros(0, np.int64) for k, name in enumerate(COUNTS)}
    ratio, bad, good = (np.array(x) for x in zip(*ratios, strict=True)) if ratios else (np.zeros(0), np.zeros(0), np.zeros(0, bool))
    failed = (out["n_words"] < 50) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
    return out | {"ratio": ratio, "bad_chunks": bad, "base_failed": failed, "kept": ~failed & good}


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measures and ``kept``.

    ``base_failed`` marks texts of under 50 words and texts of which more than half the words lie in
    three-word windows that occur again; ``kept`` also needs the compression ratios to lie in their
    bands. A null text counts as empty and is not kept. Repeated rows each get a row. Other columns
    of the input are not read and not returned."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], [id_column, *found])

    rows = docs.select(id_column, text_column)
    return map_batches(rows, score, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, {SCHEMA}")


def keep_good(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that the filter keeps, with all their columns."""
    at = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(measure(batch.column(at))["kept"]))

    return map_batches(docs, keep, docs.schema)
