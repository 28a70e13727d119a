"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscope.llm.store import stored


def _attach(pairs: DataFrame, upward: bool) -> DataFrame:
    """Point the neighbours of each ``a`` to the smallest node among them and ``a`` itself: those above
    ``a`` when ``upward``, else all of them and ``a`` too."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = pairs.join(least, "a")
    if upward:
        near = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        near = near.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
    return near.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node that has an edge
    to another. ``edges`` has two columns of numbers; direction and repeats don't matter, and rows with a
    null are ignored.

    Neighbours are attached to ever smaller nodes in turns (large star, small star) until every node
    hangs on its component's smallest. Each turn is a few joins, and there are about as many turns as the
    logarithm of the longest path."""
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b and a is not null and b is not null").distinct()
    state, pairs = None, stored(pairs, "edges")
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pairs = stored(_attach(_attach(both, upward=True), upward=False), "edges")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
