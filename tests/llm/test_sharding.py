from collections import defaultdict

from pyspark.sql import functions as F

from habitscope.llm import sharding
from tests.llm.samples import corpus, prose


def dealt(docs, shards):
    """Check that slots are gapless; returns the sizes of the shards and the shards of each text."""
    rows = sharding.shard_evenly(docs, shards).collect()
    sizes, slots, where = [0] * shards, defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
        slots[r["shard"]].append(r["slot"])
        where[r["text"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in rows) == sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in docs.collect())
    return sizes, where


def test_sizes_are_nearly_equal_and_copies_stay_together(spark):
    texts = [prose(i, 20 + i % 50) for i in range(600)] + [prose(i, 20 + i % 50) for i in range(0, 600, 3)]
    sizes, where = dealt(corpus(spark, texts), 8)
    assert max(sizes) - min(sizes) <= 2 * max(len(t.encode()) for t in texts)
    assert sum(len(s) > 1 for s in where.values()) <= 7  # only a boundary may cut a group


def test_a_huge_group_of_copies_is_divided(spark):
    sizes, where = dealt(corpus(spark, ["the same text"] * 900 + [prose(i, 3) for i in range(600)]), 8)
    assert max(sizes) - min(sizes) <= 60
    assert len(where["the same text"]) >= 3


def test_odd_rows(spark):
    docs = corpus(spark)
    repeated = docs.union(docs.limit(5)).union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    dealt(repeated, 4)
    dealt(docs.where("text is null"), 4)
    dealt(docs.limit(0), 4)


def test_clashing_columns_are_replaced(spark):
    docs = corpus(spark).withColumn("Shard", F.lit("x")).withColumn("key", F.lit(1)).withColumn("row", F.lit(2))
    out = sharding.shard_evenly(docs, 2)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "key", "row", "shard", "slot"]
    assert out.where("key = 1 and row = 2").count() == docs.count()
