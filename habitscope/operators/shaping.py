"""Reshaping operators that turn analysis results into chart-ready data.

Each works on any DataFrame; the column names are arguments. Where a result can repeat rows, an
optional ``weight`` column gives the number of rows each input row stands for, so the operators
also run on collapsed inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitscope.functions.expressions import is_number


def bin_floor(column: str | Column, width: float, origin: float = 0.0) -> Column:
    """Lower edge of the half-open bin ``[origin + k*width, origin + (k+1)*width)`` holding the value."""
    c = F.col(column) if isinstance(column, str) else column
    return (F.floor((c - F.lit(origin)) / F.lit(width)) * F.lit(width) + F.lit(origin)).cast("double")


def histogram2d(df: DataFrame, x: str, y: str, x_width: float, y_width: float,
                origin: tuple[float, float] = (0.0, 0.0), weight: str | None = None) -> DataFrame:
    """Row count per 2-D cell of half-open bins; rows with a NULL or NaN coordinate are dropped.

    Returns ``x_bin``, ``y_bin`` (lower edges) and ``count`` for non-empty cells only.
    """
    kept = df.where(is_number(x) & is_number(y))
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return (kept.groupBy(bin_floor(x, x_width, origin[0]).alias("x_bin"), bin_floor(y, y_width, origin[1]).alias("y_bin"))
            .agg(n.cast("long").alias("count")))


def share_of_total(df: DataFrame, label: str, value: str, name: str = "percent") -> DataFrame:
    """Each row's percentage of the column total. The total is a scalar subquery, not a join."""
    total = df.agg(F.sum(value)).scalar()
    return df.select(label, value, F.try_divide(F.col(value) * F.lit(100.0), total.cast("double")).alias(name))


def dense_matrix(df: DataFrame, row: str, col: str, value: str, fill: float = 0.0, wide: bool = False) -> DataFrame:
    """Complete ``row x col`` grid: every observed row value with every observed column value.

    A present cell keeps its value, even a NULL one; an absent cell gets ``fill``. NULL is a value
    on both axes and matches only NULL. ``wide=True`` pivots the grid to one column per ``col`` value.
    """
    if wide:
        return pivot_wide(dense_matrix(df, row, col, value, fill), row, col, value, label="{}")
    grid = df.select(row).distinct().crossJoin(df.select(col).distinct())
    present = df.select(F.col(row).alias("r__"), F.col(col).alias("c__"), F.col(value).alias("v__"),
                        F.lit(True).alias("present__"))
    joined = grid.join(present, F.col(row).eqNullSafe(F.col("r__")) & F.col(col).eqNullSafe(F.col("c__")), "left")
    return joined.select(
        row, col, F.when(F.col("present__").isNull(), F.lit(fill)).otherwise(F.col("v__")).alias(value)
    )


def pivot_wide(df: DataFrame, row: str, col: str, value: str, label: str = "{} days") -> DataFrame:
    """Pivot a long ``(row, col, value)`` frame wide: one column per distinct ``col`` value, in
    ascending order (NULL first), named by ``label``. The column names are part of the result's
    schema, so they are gathered first."""
    labelled = df.withColumn("label__", F.concat(F.coalesce(F.col(col).cast("string"), F.lit("null")),
                                                 F.lit(label.replace("{}", ""))))
    order = labelled.select(col, "label__").distinct().orderBy(F.col(col).asc_nulls_first())
    labels = [r["label__"] for r in order.collect()]
    return labelled.groupBy(row).pivot("label__", labels).agg(F.first(value, ignorenulls=False)).orderBy(
        F.col(row).asc_nulls_first())


def binned_mean(df: DataFrame, x: str, y: str, nulls: str = "zero", x_name: str | None = None,
                y_name: str | None = None) -> DataFrame:
    """Mean of ``y`` per ``x`` rounded to the nearest integer (halves up), in bin order.

    ``nulls='zero'`` counts a NULL in either column as 0 (and keeps it in the divisor);
    ``nulls='skip'`` drops such rows.
    """
    if nulls == "skip":
        df = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xv = F.coalesce(F.col(x), F.lit(0.0))
    yv = F.coalesce(F.col(y), F.lit(0.0))
    return (df.groupBy(F.floor(xv + F.lit(0.5)).alias(x_name or x)).agg(F.avg(yv).alias(y_name or y))
            .orderBy(x_name or x))


def cohort_pair(df: DataFrame, flag: str, value: str,
                labels: Sequence[tuple[object, str]] = ((1, "Uses Focus Apps"), (0, "No Focus Apps"))) -> DataFrame:
    """Always one row per label, in the given order: ``cohort`` and the ``value`` of the group whose
    flag matches. A missing group or a NULL value gives 0.0; other flag values are dropped."""
    picked = df.agg(*[
        F.coalesce(F.max(F.when(F.col(flag) == F.lit(v), F.col(value))), F.lit(0.0)).cast("double").alias(f"c{i}")
        for i, (v, _) in enumerate(labels)
    ])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(lbl).alias("cohort"), F.col(f"c{i}").alias("value"))
        for i, (_, lbl) in enumerate(labels)
    ])).alias("s")
    return picked.select(stacked).select("s.*").orderBy("pos").drop("pos")


def score_profile(df: DataFrame, categories: Sequence[tuple[str, str]]) -> DataFrame:
    """Turn a one-row frame of scores into ordered ``position``, ``category``, ``score`` rows."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("category"), F.col(c).cast("double").alias("score"))
        for i, (c, label) in enumerate(categories)
    ])).alias("s")
    return df.select(stacked).select("s.*").orderBy("position")


def chart_series(df: DataFrame, kind: str, x: str, y: str, name: str = "Value") -> DataFrame:
    """Project a result to a standard chart shape: ``series``, ``label``, ``value`` for pie, bar
    and line charts; ``series``, ``x``, ``y`` for scatter plots. Row order is kept."""
    if kind in ("pie", "bar", "line"):
        return df.select(F.lit(name).alias("series"), F.col(x).alias("label"), F.col(y).cast("double").alias("value"))
    if kind == "scatter":
        return df.select(F.lit(name).alias("series"), F.col(x).alias("x"), F.col(y).alias("y"))
    raise ValueError(f"unknown chart kind {kind!r}")
