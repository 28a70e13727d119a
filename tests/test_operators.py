"""Generic operators on small inputs, against direct computation."""

import math
import random
import statistics

from pyspark.sql import functions as F

from habitscope.operators.shaping import binned_mean, chart_series, histogram2d, share_of_total
from habitscope.operators.stats import describe_stats


def test_weighted_statistics_equal_the_expanded_rows(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.choice([1.0, 2.5, 4.0, None, float("nan")]), rng.randint(1, 4))
            for _ in range(60)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    expanded = df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("w").cast("int")))).drop("copy", "w")
    weighted = {r["g"]: r for r in describe_stats(df, "v", by=["g"], weight="w").collect()}
    plain = {r["g"]: r for r in describe_stats(expanded, "v", by=["g"]).collect()}
    assert set(weighted) == set(plain)
    for g, p in plain.items():
        for k in ("count", "min", "max", "mean", "median", "std_dev"):
            assert math.isclose(weighted[g][k], p[k], rel_tol=1e-9, abs_tol=1e-12), (g, k)
    values = [v for gr, v, w in rows if gr == "a" and v is not None and not math.isnan(v) for _ in range(w)]
    assert math.isclose(plain["a"]["std_dev"], statistics.pstdev(values))
    assert math.isclose(plain["a"]["median"], statistics.median(values))


def test_histogram_binned_mean_share_and_series(spark):
    df = spark.createDataFrame([(0.4, 1.0), (0.6, 1.9), (0.6, None), (-2.5, 3.0), (2.5, float("nan"))],
                               "x double, y double")
    cells = {(r[0], r[1]): r[2] for r in histogram2d(df, "x", "y", 0.5, 1.0).collect()}
    assert cells == {(0.0, 1.0): 1, (0.5, 1.0): 1, (-2.5, 3.0): 1}
    means = [tuple(r) for r in binned_mean(df, "x", "y").collect()]
    assert means[0] == (-2, 3.0) and means[1] == (0, 1.0)
    assert means[2][0] == 1 and math.isclose(means[2][1], 1.9 / 2)
    counts = spark.createDataFrame([("a", 1), ("b", 3), (None, 4)], "k string, n long")
    shares = {r[0]: r[2] for r in share_of_total(counts, "k", "n").collect()}
    assert shares == {"a": 12.5, "b": 37.5, None: 50.0}
    assert chart_series(counts, "bar", "k", "n").columns == ["series", "label", "value"]


def test_dense_matrix_wide_and_approx_median(spark):
    from habitscope.operators.shaping import dense_matrix
    df = spark.createDataFrame([("a", 1, 2.0), ("b", 2, None)], "r string, c int, v double")
    wide = {r["r"]: r.asDict() for r in dense_matrix(df, "r", "c", "v", wide=True).collect()}
    assert wide == {"a": {"r": "a", "1": 2.0, "2": 0.0}, "b": {"r": "b", "1": 0.0, "2": None}}
    values = spark.createDataFrame([(float(i),) for i in range(101)], "v double")
    (row,) = describe_stats(values, "v", approx=True).collect()
    assert row["count"] == 101 and abs(row["median"] - 50.0) <= 1.0


def test_moments_give_pearson_and_least_squares(spark):
    from habitscope.operators.stats import correlation_from_moments, moments, trend_from_moments
    rng = random.Random(5)
    pts = [(rng.uniform(0, 10), None) for _ in range(3)] + [(x, 2.0 * x + rng.gauss(0, 1)) for x in
                                                           (rng.uniform(0, 10) for _ in range(200))]
    df = spark.createDataFrame(pts + [(float("nan"), 1.0)], "x double, y double")
    slope, intercept = trend_from_moments()
    (row,) = moments(df, "x", "y").select("n", correlation_from_moments().alias("r"), slope.alias("b"),
                                          intercept.alias("a")).collect()
    xs, ys = [p[0] for p in pts[3:]], [p[1] for p in pts[3:]]
    fit = statistics.linear_regression(xs, ys)
    assert row["n"] == 200
    assert math.isclose(row["r"], statistics.correlation(xs, ys), rel_tol=1e-9)
    assert math.isclose(row["b"], fit.slope, rel_tol=1e-9) and math.isclose(row["a"], fit.intercept, rel_tol=1e-9)
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    (row,) = moments(flat, "x", "y").select(correlation_from_moments().alias("r"), slope.alias("b")).collect()
    assert row["r"] is None and row["b"] is None
