import math
import random

import numpy as np
import pytest

from habitscope.llm import jobs, vector_search

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain(rows, queries, k):
    """The same search by computing every product."""
    fine = {i: v for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    asked = {i for i, *_ in queries} & set(fine)
    out = []
    for q in asked:
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(fine[q], v)), i) for i, v in fine.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def vectors(seed: int, n: int, width: int, spread: float) -> list:
    """Vectors around a few centres, of very different lengths, with many equal ones."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(5, width))
    out = []
    for i in range(n):
        v = (centres[i % 5] + spread * pick.normal(size=width)) * pick.choice([1, 8, 64, 300])
        out.append((i, [float(x) for x in np.floor(v)] if i % 7 else [5.0] * width, None))
    return out


@pytest.mark.parametrize("spread", [0.02, 0.3, 3.0])
def test_results_equal_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "BLOCK_NUMBERS", 400)  # several blocks of queries
    rows = vectors(3, 900, 12, spread)
    queries = [r for r in rows if r[0] % 9 == 0]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = vector_search.largest_products(table, table.where("vec_id % 9 = 0"), k=7)
    assert sorted(map(tuple, found.collect())) == plain(rows, queries, 7)


def test_both_ways_of_pruning_find_the_same(monkeypatch):
    rows = vectors(8, 3000, 16, 0.2)
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    lengths = np.linalg.norm(matrix, axis=1)
    order = np.argsort(-lengths)
    results = []
    for narrow in (-1.0, 0.5, 2.0):
        monkeypatch.setattr(vector_search, "NARROW", narrow)
        block = vector_search.Block(ids[:200], matrix[:200], 10)
        block.add(ids[order], matrix[order], lengths[order])
        results.append(block.result())
    assert results[0] == results[1] == results[2] and results[0].num_rows == 2000


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0], 1), (1, None, 1), (2, [], 1), (3, [math.nan, 1.0], 1), (4, [1.0, None], 1), (5, [math.inf, 0.0], 1), (None, [9.0, 9.0], 1),
            (6, [0.0, 0.0], 1), (7, [-3.0, 1.0], 1), (7, [-3.0, 1.0], 1), (8, [2.0], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, vector_search.largest_products(table, table, k=3).collect()))
    assert found == plain(rows, rows, 3) and (0, 1, 8, 2) in found
    assert vector_search.largest_products(table.limit(0), table).count() == 0
    assert vector_search.largest_products(table, table.limit(0)).count() == 0


def test_search_over_a_table(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rows = [(r["vec_id"], [math.floor(64 * x) for x in r["embedding"]], None) for r in jobs.table(spark, folder, "embeddings").collect()]
    found = sorted(map(tuple, jobs.nearest_vectors(spark, folder).collect()))
    assert found == plain(rows, [r for r in rows if r[0] % 20 == 0], 20)
