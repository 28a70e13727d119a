"""Texts of over a megabyte are worked through in pieces; the results must be those of whole texts."""

import re

import numpy as np
import pyarrow as pa
import pytest

from habitscope.llm import jaccard, quality, repeats
from habitscope.llm import words as W
from tests.llm.samples import by_id, corpus, prose
from tests.llm.test_quality import plain_counts

SIZE = W.GROUP_BYTES
LONG = {
    "prose": prose(7, 260_000),
    "one word": "x" * (SIZE + 5),
    "two words in many blocks": "é" * SIZE + " " + "y" * (SIZE // 2),
    "short words": "a " * SIZE,
    "white space": " \n" * SIZE,
    "long lines, twice": ("z" * (SIZE - 1) + " end\n") * 2 + "\n \n",
    "a word ends with a block": "b" * (SIZE // 2) + " " + "c" * (SIZE // 2 - 1) + " Dd d",
}


@pytest.fixture(params=LONG)
def text(request) -> str:
    found = LONG[request.param]
    assert len(found.encode()) > SIZE
    return found


def test_quality_counts_equal_a_plain_count(text):
    found = quality.measure(pa.array([text, "a few words", text]))
    for row, own in enumerate((text, "a few words", text)):
        want = plain_counts(own)
        assert {name: found[name][row] for name in want} == want


@pytest.mark.parametrize("size", [1, 3, 5])
def test_shingle_sets_equal_those_of_the_whole_text(text, size):
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends = W.runs(W.NOT_SPACE[data], np.array([0, len(data)]))
    words = W.ByteHashes(data, W.LOWER_VALUES).of(starts, ends)
    want = np.unique(W.shingles(words, np.zeros(len(words)), min(size, max(1, len(words))))[0])
    (found, bounds), = jaccard.sets_of(pa.array([text]), size)
    assert np.array_equal(found, want) and bounds.tolist() == [0, len(want)]
    plain = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    assert len(found) == len({tuple(plain[k:k + size]) for k in range(max(1, len(plain) - size + 1))} - {()})


def test_stretches_equal_those_of_the_whole_text(text):
    data = np.frombuffer(text.encode(), np.uint8)
    whole, pieces = repeats.stretches(data, np.array([0, len(data)]), 100), repeats.long_stretches(data, 100)
    assert all(np.array_equal(a, b) for a, b in zip(whole, pieces, strict=True))


def test_long_copies_are_found_in_tables(spark):
    """Two copies of a long text, one of them with another beginning, and a short text taken from it."""
    texts = [LONG["prose"], "another beginning " + LONG["prose"], LONG["prose"][600_000:600_900]]
    docs = corpus(spark, texts)
    near = by_id(jaccard.near_duplicates(docs))
    assert [near[i]["component_id"] for i in range(3)] == [0, 0, 2]
    cut = by_id(repeats.remove_repeats(docs))
    assert [cut[i]["n_bytes"] - cut[i]["n_removed"] for i in range(3)] == [len(texts[0].encode()), len("another beginning "), 0]
