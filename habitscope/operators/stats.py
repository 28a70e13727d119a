"""Statistical operators: descriptive statistics, box-plot summaries and scatter-pair moments.

All are aggregates with partial (map-side) aggregation. Exact quantiles use Spark's ``percentile``,
whose optional frequency argument lets collapsed inputs (a value and how often it occurs) be
summarised exactly; its state is one counter per distinct value in the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitscope.functions.expressions import is_number


def _join_on_groups(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join per-group results back on the group columns, NULL matching NULL. Without groups the
    right side is a single row."""
    if not by:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(b).alias(f"{b}__r") for b in by], *[c for c in right.columns if c not in by])
    cond = [F.col(b).eqNullSafe(F.col(f"{b}__r")) for b in by]
    return left.join(renamed, cond, "inner").drop(*[f"{b}__r" for b in by])


def describe_stats(df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None,
                   keep_empty: bool = False, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """count, min, max, mean, median (mean of the two middle values for an even count) and the
    population standard deviation of the non-NULL, non-NaN values of ``column``, per ``by`` group.

    ``weight`` names a column holding how many rows each input row stands for. Groups without a
    value are dropped unless ``keep_empty`` is set, in which case their statistics are NULL.
    ``approx=True`` takes the median from a quantile sketch (a value of the data within
    count / ``accuracy`` ranks of the middle) instead of keeping every distinct value.
    """
    if approx and weight is None:
        v = F.when(is_number(column), F.col(column).cast("double"))
        out = df.select(*by, v.alias("v__")).groupBy(*by).agg(
            F.count("v__").alias("count"), F.min("v__").alias("min"), F.max("v__").alias("max"),
            F.avg("v__").alias("mean"), F.percentile_approx("v__", 0.5, accuracy).alias("median"),
            F.stddev_pop("v__").alias("std_dev"))
        return out if keep_empty else out.where(F.col("count") > 0)
    v = F.when(is_number(column), F.col(column).cast("double"))
    prepared = df.select(*by, v.alias("v__"), (F.col(weight) if weight else F.lit(1)).cast("long").alias("w__"))
    prepared = prepared.withColumn("w__", F.when(F.col("v__").isNotNull(), F.col("w__")).otherwise(F.lit(0)))
    if weight is None:
        moments = prepared.groupBy(*by).agg(
            F.count("v__").alias("count"),
            F.min("v__").alias("min"),
            F.max("v__").alias("max"),
            F.avg("v__").alias("mean"),
            F.median("v__").alias("median"),
            F.stddev_pop("v__").alias("std_dev"),
        )
    else:
        first = prepared.groupBy(*by).agg(
            F.sum("w__").alias("count"),
            F.min("v__").alias("min"),
            F.max("v__").alias("max"),
            F.try_divide(F.sum(F.col("v__") * F.col("w__")), F.sum("w__").cast("double")).alias("mean"),
            F.percentile(F.col("v__"), F.lit(0.5), F.col("w__")).alias("median"),
        )
        # Second pass for the spread, centred on the group mean for accuracy.
        spread = _join_on_groups(prepared, first.select(*by, F.col("mean").alias("m__")), by)
        spread = spread.groupBy(*by).agg(
            F.try_divide(F.sum(F.col("w__") * (F.col("v__") - F.col("m__")) ** 2), F.sum("w__").cast("double"))
            .alias("var__"))
        moments = _join_on_groups(first, spread, by).select(
            *by, "count", "min", "max", "mean", "median", F.sqrt("var__").alias("std_dev"))
    moments = moments.withColumn("count", F.col("count").cast("long"))
    if not keep_empty:
        moments = moments.where(F.col("count") > 0)
    return moments


def box_fences(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column]:
    iqr = q3 - q1
    return q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def nearest_rank_quantiles(df: DataFrame, group: str, value: str, weight: str,
                           probabilities: Sequence[float]) -> DataFrame:
    """Per group, for each p the data value at 0-based position round(p * (n - 1)) of the sorted
    values, where ``weight`` says how many rows each input row stands for. The values are
    collapsed to one row per distinct value first, and a running weight finds each position, so
    the state is one row per distinct value and rows are never repeated. Returns ``group``,
    ``n`` and ``q0``, ``q1``, ... in the order of ``probabilities``."""
    hist = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.sum(weight).alias("w__"))
    by_value = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum__", F.sum("w__").over(by_value)).withColumn(
        "n__", F.sum("w__").over(Window.partitionBy(group)))
    picks = [F.min(F.when(F.col("cum__") >= F.floor(F.lit(float(p)) * (F.col("n__") - 1) + F.lit(0.5)) + 1,
                          F.col(value))).alias(f"q{i}") for i, p in enumerate(probabilities)]
    return hist.groupBy(group).agg(F.max("n__").alias("n"), *picks)


def box_summary(df: DataFrame, group: str, value: str, weight: str | None = None, approx: bool = False,
                k: float = 1.5) -> DataFrame:
    """Box-plot summary per group: count, mean, q1, median, q3, Tukey whiskers (the extreme values
    within ``k`` IQRs of the quartiles) and the number of values outside the fences.

    Exact quartiles interpolate linearly (quantile p at position p*(n-1)). ``approx=True`` returns
    instead the data value nearest that position (within half a rank), which is a value that
    actually occurs; both work on weighted, collapsed input and keep one entry per distinct value.
    """
    w = F.col(weight) if weight else F.lit(1)
    rows = df.select(group, F.col(value).cast("double").alias("v__"), w.cast("long").alias("w__")).where(
        F.col("v__").isNotNull())
    moments = rows.groupBy(group).agg(
        F.sum("w__").alias("count"),
        F.try_divide(F.sum(F.col("v__") * F.col("w__")), F.sum("w__").cast("double")).alias("mean"))
    if approx:
        q = nearest_rank_quantiles(rows, group, "v__", "w__", (0.25, 0.5, 0.75)).select(
            group, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    else:
        q = rows.groupBy(group).agg(
            F.percentile(F.col("v__"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("w__")).alias("q__")
        ).select(group, F.col("q__")[0].alias("q1"), F.col("q__")[1].alias("median"), F.col("q__")[2].alias("q3"))
    stats = _join_on_groups(moments, q, [group])
    lo, hi = box_fences(F.col("q1"), F.col("q3"), k)
    stats = stats.withColumn("lo__", lo).withColumn("hi__", hi)
    inside = F.col("v__").between(F.col("lo__"), F.col("hi__"))
    tails = _join_on_groups(rows, stats.select(group, "lo__", "hi__"), [group]).groupBy(group).agg(
        F.min(F.when(inside, F.col("v__"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v__"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("w__")).otherwise(F.lit(0))).alias("outlier_count"),
    )
    return _join_on_groups(stats, tails, [group]).select(
        group, F.col("count").cast("long"), "mean", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("outlier_count").cast("long"))


def box_outliers(df: DataFrame, summary: DataFrame, group: str, value: str, k: float = 1.5) -> DataFrame:
    """The rows of ``df`` whose ``value`` lies strictly outside its group's fences in ``summary``."""
    lo, hi = box_fences(F.col("q1"), F.col("q3"), k)
    fences = summary.select(group, lo.alias("lo__"), hi.alias("hi__"))
    v = F.col(value)
    return (_join_on_groups(df.where(v.isNotNull()), fences, [group])
            .where((v < F.col("lo__")) | (v > F.col("hi__"))).drop("lo__", "hi__"))


# Per-group sums from which correlation and least-squares lines follow.
MOMENTS = ("n", "sx", "sy", "sxx", "syy", "sxy", "x_low", "x_high", "y_low", "y_high")


def moments(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """n, sum x, sum y, sum x^2, sum y^2, sum xy and the extremes over rows where both values are numbers."""
    kept = df.where(is_number(x) & is_number(y)).select(*by, F.col(x).cast("double").alias("x"),
                                                        F.col(y).cast("double").alias("y"))
    return kept.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.min("x").alias("x_low"), F.max("x").alias("x_high"),
        F.min("y").alias("y_low"), F.max("y").alias("y_high"))


def _spreads() -> tuple[Column, Column, Column]:
    n = F.col("n").cast("double")
    sxx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    syy = n * F.col("syy") - F.col("sy") * F.col("sy")
    sxy = n * F.col("sxy") - F.col("sx") * F.col("sy")
    return sxx, syy, sxy


def _varies(name: str, spread: Column) -> Column:
    # The extremes tell a constant column exactly; in the sums of many rows rounding would hide it.
    return (F.col(f"{name}_low") < F.col(f"{name}_high")) & (spread > 0)


def correlation_from_moments() -> Column:
    """Pearson coefficient from ``MOMENTS`` columns; NULL when n < 2 or a variance is zero."""
    sxx, syy, sxy = _spreads()
    ok = (F.col("n") >= 2) & _varies("x", sxx) & _varies("y", syy)
    r = sxy / F.sqrt(sxx * syy)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def trend_from_moments() -> tuple[Column, Column]:
    """Least-squares ``slope`` and ``intercept`` from ``MOMENTS`` columns; NULL when n < 2 or x is constant."""
    sxx, _, sxy = _spreads()
    n = F.col("n").cast("double")
    ok = (F.col("n") >= 2) & _varies("x", sxx)
    slope = F.when(ok, sxy / sxx)
    intercept = F.when(ok, (F.col("sy") - slope * F.col("sx")) / n)
    return slope, intercept
