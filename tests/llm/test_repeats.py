import random

import numpy as np
import pytest

from habitscope.llm import jobs, repeats
from tests.llm.samples import by_id, corpus, odd_texts, texts_of


def plain(texts: dict[int, str], length: int) -> dict:
    seen, out = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - length + 1):
            window = data[k:k + length]
            if window in seen:
                gone[k:k + length] = True
            seen.add(window)
        cut = gone[:-1]
        out[i] = (len(data), int(cut.sum()), int((np.diff(np.append(0, cut.astype(int))) == 1).sum()), bytes(b for b, g in zip(data, cut, strict=True) if not g))
    return out


def tangled() -> list[str]:
    """Made-up texts over few letters with copied, shifted and joined passages, and long runs."""
    pick = random.Random(9)
    parts = ["".join(pick.choices("ab é", weights=[8, 8, 2, 1], k=pick.randint(20, 260))) for _ in range(25)] + ["a" * 150, "a" * 99, "ab" * 90, "zyxwvutsrqponmlkjihgfedcba" * 6]
    return ["".join(pick.choice(parts) for _ in range(pick.randint(1, 6))) for _ in range(150)]


@pytest.mark.parametrize("source", ["odd", "tangled", "table"])
def test_cut_texts_equal_a_plain_search(spark, data_dir, source):
    docs = {"odd": lambda: corpus(spark, odd_texts() * 2), "tangled": lambda: corpus(spark, tangled()), "table": lambda: jobs.table(spark, str(data_dir / "sf0.001"), "documents")}[source]()
    found = by_id(repeats.remove_repeats(docs))
    want = plain(texts_of(docs), 100)
    assert found.keys() == want.keys()
    for i, r in found.items():
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == want[i][:3], i
        assert bytes(r["kept"]) == want[i][3]
    assert sum(w[1] for w in want.values()) > 0


def test_suffix_order():
    pick = random.Random(2)
    for letters in ("ab", "a", "abcdefgh", "\x00\xff"):
        text = "".join(pick.choices(letters, k=400)).encode("latin-1")
        wanted = np.array([pick.random() < 0.5 for _ in text])
        order = repeats.suffix_order(np.frombuffer(text, np.uint8), wanted, 40)
        assert sorted(order) == np.flatnonzero(wanted).tolist()
        padded = text + b"\x00" * 60
        prefixes = [padded[i:i + 40] for i in order]
        assert prefixes == sorted(prefixes)


def test_null_and_repeated_ids(spark):
    rows = [(None, "x" + "q" * 150), (1, "q" * 120), (1, "q" * 120), (None, None)]
    found = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(0, 0, 0), (0, 151, 150), (1, 120, 120), (1, 120, 120)]
    assert repeats.remove_repeats(corpus(spark).limit(0)).count() == 0
