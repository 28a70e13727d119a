"""The collapsed-section join against a brute-force join of the raw rows, with a hot key."""

import random

from pyspark.sql import functions as F

from habitscope.functions import weighted as W

from .compare import assert_same_rows


def _tables(spark):
    rng = random.Random(7)
    left, right = [], []
    for _ in range(40):  # one respondent holding many rows on both sides
        left.append((1, rng.choice(["a", "b", None])))
        right.append((1, rng.choice([1.5, 2.0, None, 7.25])))
    for user in range(2, 60):
        for _ in range(rng.randint(0, 3)):
            left.append((user, rng.choice(["a", "b", "c", None])))
        for _ in range(rng.randint(0, 3)):
            right.append((user, rng.choice([0.0, 3.5, None, 9.0, float("nan")])))
    return (spark.createDataFrame(left, "user_id long, g string"),
            spark.createDataFrame(right, "user_id long, x double"))


def test_combine_matches_brute_force_join(spark):
    left, right = _tables(spark)
    brute = left.join(right, "user_id").groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"))
    joined = W.combine(W.section(left, by=["g"]), W.section(right, measures=["x"]))
    fast = joined.groupBy("g").agg(W.rows().alias("n"), W.mean("x").alias("m"))
    assert_same_rows(fast.collect(), brute.collect(), ordered=False)


def test_combine_with_several_attribute_free_sections(spark):
    left, right = _tables(spark)
    third = spark.createDataFrame([(1, 2.0), (1, None), (1, 4.0), (3, 1.0), (5, 8.0), (5, 8.0)], "user_id long, y double")
    brute = (left.join(right, "user_id").join(third, "user_id").groupBy("g")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my")))
    joined = W.combine(W.section(left, by=["g"]), W.section(right, measures=["x"]), W.section(third, measures=["y"]))
    fast = joined.groupBy("g").agg(W.rows().alias("n"), W.mean("x").alias("mx"), W.mean("y").alias("my"))
    assert_same_rows(fast.collect(), brute.collect(), ordered=False)


def test_pairing_counts_beyond_64_bits_keep_exact_means(spark):
    # One key with 100,000 rows in each of four tables stands for 10^20 joined rows.
    big = spark.range(100_000).select(F.lit(1).cast("long").alias("user_id"), (F.col("id") % 3).cast("double").alias("x"))
    sides = [W.section(big, by=[F.lit("g").alias("g")], measures={"a": F.col("x")}),
             W.section(big, measures={"b": F.col("x")}), W.section(big), W.section(big)]
    (row,) = W.combine(*sides).groupBy("g").agg(W.rows().alias("n"), W.mean("a").alias("ma"),
                                                W.mean("b").alias("mb")).collect()
    assert row["n"] == 10 ** 20
    assert abs(row["ma"] - 1.0) < 1e-4 and abs(row["mb"] - 1.0) < 1e-4
