import random
import re

import numpy as np
import pytest

from habitscope.llm import jaccard, jobs
from habitscope.llm.components import components
from tests.llm.samples import by_id, corpus, odd_texts, texts_of


def plain(texts: dict[int, str], size: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    having, root = {}, {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        overlap = {}
        for shingle in own:
            for j in having.setdefault(shingle, []):
                overlap[j] = overlap.get(j, 0) + 1
            having[shingle].append(i)
        for j, n in overlap.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def edited(seed: int) -> list[str]:
    """Groups of near copies around the threshold, with a passage that all texts share."""
    pick = random.Random(seed)
    passage = " ".join(f"common{i}" for i in range(30))
    out = []
    for length in (3, 8, 20, 40, 100, 300):
        for _ in range(6):
            base = [f"w{pick.randrange(5000)}" for _ in range(length)]
            for _ in range(pick.randint(1, 12)):
                copy = list(base)
                for _ in range(pick.randint(0, max(1, length // 20))):
                    copy[pick.randrange(len(copy))] = f"w{pick.randrange(5000)}"
                out.append(" ".join(copy + [passage] * pick.randint(0, 1)))
    pick.shuffle(out)
    return out


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
@pytest.mark.parametrize("source", ["odd", "edited", "table"])
def test_components_equal_a_plain_join(spark, data_dir, size, percent, source):
    docs = {"odd": lambda: corpus(spark, odd_texts() * 2), "edited": lambda: corpus(spark, edited(4)), "table": lambda: jobs.table(spark, str(data_dir / "sf0.01"), "documents")}[source]()
    found = by_id(jaccard.near_duplicates(docs, size, percent))
    want = plain(texts_of(docs), size, percent)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == want
    assert source == "odd" or len({c for _, c in want.values()}) < len(want)


def test_large_blocks_are_computed_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 5)
    docs = corpus(spark, edited(6))
    found = by_id(jaccard.near_duplicates(docs, 3, 80))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == plain(texts_of(docs), 3, 80)


def test_components_of_paths_cycles_and_stars(spark):
    pick = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, 7), (7, 9), (9, 5), (3, 3), (None, 4)] + [(1000, i) for i in range(2000, 2100)]
    pick.shuffle(edges)
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 5: 5, 7: 5, 9: 5, 1000: 1000, **{i: 1000 for i in range(2000, 2100)}}


def test_labels_follow_links():
    sets = [np.arange(a, a + 20, dtype=np.uint64) for a in (0, 100, 1, 2, 3, 101)]
    assert jaccard.labels(sets, 90).tolist() == [0, 1, 0, 0, 0, 1]


def test_null_ids_repeats_and_empty_table(spark):
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (2, "A b c d"), (None, "x y z w"), (None, None)]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 0), (0, 2), (2, 2), (4, 2), (4, 2)]
    assert jaccard.near_duplicates(corpus(spark).limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = corpus(spark, [None, "same words here again", "Same words here again", "other text", None])
    kept = jaccard.keep_first(docs, 3, 90)
    assert kept.schema == docs.schema and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 4]


def test_unlike_texts_of_few_words_form_no_blocks(spark):
    """Made-up texts of 80 words share many n-grams by chance, and never enough of them."""
    def sent(n: int) -> tuple[int, int]:
        pick = random.Random(n)
        docs = corpus(spark, [" ".join(f"w{pick.randrange(80)}" for _ in range(100)) for _ in range(n)]).cache()
        return jaccard.linked_blocks(docs, 3, 90, "text").count(), {r["component_id"] for r in jaccard.near_duplicates(docs, 3, 90).collect()} == set(range(n))

    assert sent(2000) == sent(6000) == (0, True)


@pytest.mark.parametrize("count", [1, 5, 6, 23])
def test_every_two_rows_of_a_column_share_a_tile(count):
    rows = np.arange(count, dtype=np.uint64) * np.uint64(7919)
    cell, tile = jaccard.tiles_of(np.full(count, 3, np.uint64), rows, np.full(count, 3 * 1024 if count > 5 else 10))
    sharing = {(a, b) for t in set(tile.tolist()) for a in cell[tile == t].tolist() for b in cell[tile == t].tolist()}
    assert sharing == {(a, b) for a in range(count) for b in range(count)}
