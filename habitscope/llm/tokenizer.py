"""Tokenizing whole columns of text with the ranks of a public byte-level tokenizer.

Most words of a corpus recur, and byte-level tokenizers never merge across the white space before a
word. So each text is cut before its white space, and the ids of a piece are kept in a table of fixed
size, which is looked up for all pieces of many documents at once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken

from habitscope.llm import words as W

#: How the tokenizers of the GPT-2 family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The control token of that family, whose id follows the ranks.
END_OF_TEXT = "<|endoftext|>"
#: Entries of the table (about 30 bytes each), and the most ids that an entry holds.
ENTRIES, WIDTH = 1 << 21, 10

_BREAK = W.byte_class(b" \n")
_VISIBLE = W.byte_class(bytes([*range(33, 127), *range(128, 256)]))
_BEYOND_ASCII = W.byte_class(bytes(range(128, 256)))
#: The last byte but one of every white-space character beyond ASCII.
_MAYBE_SPACE = W.byte_class(b"\xc2\x80\x81\x9a")


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a row starts, or a space or line break follows a character that is not white space."""
    cut = _BREAK[data]
    cut[1:] &= _VISIBLE[data[:-1]]
    cut[2:] &= ~(_BEYOND_ASCII[data[1:-1]] & _MAYBE_SPACE[data[:-2]])
    cut[offsets[offsets < len(data)]] = True
    return np.flatnonzero(cut)


def parts(data: np.ndarray, size: int = W.GROUP_BYTES, window: int = 1 << 16) -> Iterator[tuple[int, int]]:
    """Bounds of parts of a long text, each of ``size`` bytes and on to where the next piece starts."""
    at, look = 0, size
    while look < len(data):
        # The two bytes before the window tell whether a piece starts right there.
        starts = piece_starts(data[look - 2:look + window], np.zeros(1, np.int64))
        starts = starts[starts >= 2]
        if len(starts):
            cut = look - 2 + int(starts[0])
            yield at, cut
            at, look = cut, cut + size
        else:
            look += window
    yield at, len(data)


def id_type(path: str) -> np.dtype:
    """Unsigned little-endian numbers: of two bytes where the file's ids (and one more) fit them."""
    with open(path, "rb") as lines:
        return np.dtype("<u2" if max(int(line.split()[1]) for line in lines) < (1 << 16) - 1 else "<u4")


class Encoder:
    """Token ids by a file of ranks (one base64 token and its id per line). An end-of-text token written
    out in a text is ordinary text, or with ``control`` its one id."""

    def __init__(self, path: str, control: bool = False):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: max(ranks.values()) + 1})
        # The token has no white space, so it always lies within one piece.
        self.encode_piece = partial(self.encoding.encode, allowed_special="all") if control else self.encoding.encode_ordinary
        self.dtype = id_type(path)
        self.keys = np.zeros(ENTRIES, np.uint64)
        self.sizes = np.zeros(ENTRIES, np.uint8)
        self.ids = np.zeros((ENTRIES, WIDTH), self.dtype)

    def _group(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys = W.ByteHashes(data).of(starts, ends)
        slots = (keys & np.uint64(ENTRIES - 1)).astype(np.int64)
        sizes, ids = self.sizes[slots].astype(np.int64), self.ids[slots]
        missing = np.flatnonzero((self.keys[slots] != keys) | (sizes == 0))
        new, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
        first, text = missing[first], data.tobytes()
        got = [self.encode_piece(text[a:b].decode()) for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        new_sizes = np.fromiter(map(len, got), np.int64, len(got))
        short = new_sizes <= WIDTH
        table = np.zeros((len(got), WIDTH), self.dtype)
        fitting = np.where(short, new_sizes, 0)
        table[np.arange(WIDTH) < fitting[:, None]] = [i for one in got if len(one) <= WIDTH for i in one]
        sizes[missing], ids[missing] = new_sizes[back], table[back]
        at = slots[first[short]]
        # Of new pieces with the same slot one stays; all three arrays must name the same one.
        at, one = np.unique(at, return_index=True)
        self.keys[at], self.sizes[at], self.ids[at] = new[short][one], new_sizes[short][one], table[short][one]

        bounds = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, out=bounds[1:])
        out, rest = np.empty(bounds[-1], self.dtype), np.ones(bounds[-1], bool)
        for k in np.flatnonzero(sizes > WIDTH).tolist():
            rest[bounds[k]:bounds[k + 1]] = False
        out[rest] = ids[np.arange(WIDTH) < np.where(sizes <= WIDTH, sizes, 0)[:, None]]
        long = np.flatnonzero(sizes[missing] > WIDTH)
        for k, piece in zip(missing[long].tolist(), back[long].tolist(), strict=True):
            out[bounds[k]:bounds[k + 1]] = got[piece]
        return out, bounds[np.searchsorted(starts, offsets)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a column, one after another, and where each text's ids start
        (with the end of the last). A null or empty text has none."""
        ids, bounds, total = [np.zeros(0, self.dtype)], [np.zeros(1, np.int64)], 0
        for _, _, data, offsets in W.text_groups(column):
            if not len(data):
                got, at = ids[0], np.zeros(len(offsets), np.int64)
            elif len(offsets) > 2:
                got, at = self._group(data, offsets)
            else:  # one text, of any length
                got = np.concatenate([self._group(data[a:b], np.array([0, b - a]))[0] for a, b in parts(data)])
                at = np.array([0, len(got)])
            ids.append(got)
            bounds.append(at[1:] + total)
            total += len(got)
        return np.concatenate(ids), np.concatenate(bounds)


@lru_cache(maxsize=1)
def encoder(path: str, control: bool = False) -> Encoder:
    """The encoder of this Python worker."""
    return Encoder(path, control)
