import hashlib
import random
import re

import pytest

from habitscope.llm import decontamination, jobs
from tests.llm.samples import by_id, corpus, texts_of


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(text, items, size=10):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        other = words(item)
        for k in range(max(1, len(other) - size + 1)) if other else ():
            window = other[k:k + size]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(str(name))
    return len(own), len(hit), sorted(names)


def check(docs, benchmark, **more):
    items = [tuple(r) for r in benchmark.select("item_id", "text").collect()]
    found = by_id(decontamination.find_contamination(docs, benchmark, **more))
    texts = texts_of(docs)
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == plain(text, items), text[:200]
        assert found[i]["contaminated"] == (found[i]["n_hit"] > 0)
    return found


@pytest.mark.parametrize("block_words", [1 << 20, 20])
def test_planted_and_hard_cases(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    pick = random.Random(3)
    few = lambda n: " ".join(pick.choices("a b c über D".split(), k=n))
    items = [(i, few(pick.choice((0, 1, 2, 3, 9, 10, 11, 25)))) for i in range(12, 30)] + [(1, None), (2, "-- !"), (30, "x y z " * 8), (30, "one item in two rows with the same id and ten words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [None, "", "a", few(3000), "x y, z. " * 20, *(few(40) for _ in range(30)), *(f"{few(4)}; {str(t).upper()}! {few(4)}" for _, t in items), "No match at all"]
    check(corpus(spark, texts), benchmark)


def test_tables(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    found = check(jobs.table(spark, folder, "documents"), jobs.table(spark, folder, "benchmark"))
    assert any(r["contaminated"] for r in found.values())
    digests = by_id(jobs.corpus_contamination(spark, folder))
    assert {i: r["items_sha256"] for i, r in digests.items()} == {i: hashlib.sha256(",".join(r["items"]).encode()).hexdigest() for i, r in found.items()}


def test_filter_and_empty_tables(spark):
    docs = corpus(spark, ["a b c d e f g h i j k", "b c d e f g h i j k", "clean", None])
    benchmark = spark.createDataFrame([(1, "x a b c d e f g h i j")], "item_id long, text string")
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.schema == docs.schema and {r["doc_id"] for r in kept.collect()} == {1, 2, 3}
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == 4
    assert decontamination.find_contamination(docs.limit(0), benchmark).count() == 0
