"""Words, shingles and byte strings of whole columns of text, as numpy arrays.

The functions work on the UTF-8 bytes of an Arrow string column, so no Python string is made per
document or word. Hashes are 64 bits wide and the same in every process. A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Documents are handled in groups of about this many bytes, so that temporary arrays stay small.
GROUP_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 2)  # odd; 3 modulo 4, so its powers keep high order
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


#: A 64-bit value for each byte, and the same with A-Z read as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """A table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(pattern_bytes)] = True
    return table


#: Everything but ASCII white space.
NOT_SPACE = ~byte_class(b"\t\n\v\f\r ")
#: Letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_class(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(size + 1, base)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole rows: (first row, row after the last, bytes, offsets
    of the rows in them). A row longer than ``group_bytes`` forms a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + group_bytes, "right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


class ByteHashes:
    """Hashes of any byte ranges of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        size = max(GROUP_BYTES, 1 << max(0, len(data)).bit_length())
        power, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * power[:len(data)], out=self.sums[1:])

    def plain(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each range's sum of values, weighted by place in the range."""
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.plain(starts, ends) + (ends - starts).astype(np.uint64))


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values; a run ends where its row ends."""
    first, last = member.copy(), member.copy()
    first[1:] &= ~member[:-1]
    last[:-1] &= ~member[1:]
    edge = offsets[offsets < len(member)]
    first[edge] = member[edge]
    edge = offsets[offsets > 0] - 1
    last[edge] = member[edge]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def row_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row that holds each byte position."""
    return np.searchsorted(offsets, positions, "right") - 1


def per_row(member: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many true values each row has."""
    sums = np.zeros(len(member) + 1, np.int64)
    np.cumsum(member, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words within a row, and the index of each one's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += words[k:k + n]
    at = np.flatnonzero(rows[:n] == rows[size - 1:])
    return mix(out[at]), at


def blocks(data: np.ndarray, size: int = GROUP_BYTES // 2) -> Iterator[np.ndarray]:
    """An array in parts, for steps whose temporary arrays would be too large for all of it."""
    return (data[lo:lo + size] for lo in range(0, len(data), size))


def long_runs(data: np.ndarray, inside: np.ndarray, values: np.ndarray = BYTE_VALUES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one text of any length, block by block: the hashes (those of ``ByteHashes``) of the maximal runs of
    bytes that ``inside`` marks, and whether each holds more than white space. A run may span many blocks."""
    open_ = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    for block in blocks(data):
        member = inside[block]
        starts, ends = runs(member, np.array([0, len(block)]))
        visible = np.append(0, np.cumsum(NOT_SPACE[block]))
        found = ByteHashes(block, values).plain(starts, ends), (ends - starts).astype(np.uint64), visible[ends] > visible[starts]
        if len(open_[0]) and member[0]:  # the run goes on
            found[0][:1] = open_[0] + found[0][:1] * np.uint64(pow(int(_BASE), int(open_[1][0]), 1 << 64))
            found[1][:1] += open_[1]
            found[2][:1] |= open_[2]
        else:
            found = tuple(map(np.append, open_, found))
        done = len(found[0]) - int(member[-1])
        open_ = tuple(part[done:] for part in found)
        yield mix(found[0][:done] + found[1][:done]), found[2][:done]
    yield mix(open_[0] + open_[1]), open_[2]


def long_shingles(data: np.ndarray, size: int, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hashes of every ``size`` consecutive words of one text of any length."""
    out, last = [np.zeros(0, np.uint64)], np.zeros(0, np.uint64)
    for words, _ in long_runs(data, NOT_SPACE, values):
        words = np.append(last, words)
        out.append(shingles(words, np.zeros(len(words), np.int8), size)[0])
        last = words[max(0, len(words) - size + 1):]
    return np.concatenate(out)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether an earlier position has it."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return any_other, later
