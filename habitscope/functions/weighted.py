"""Aggregates over "every pairing" joins without producing the pairs.

The analyses join respondent tables on ``user_id`` keeping every pairing: a user with two rows on
each side contributes four joined rows. A hot ``user_id`` holding a large share of the rows would make
that join quadratic and would land in a single task. Sums and counts factorise over the join instead:
for one user, the joined rows carry every combination of that user's rows, so

    sum over pairs of x  =  (sum of x on x's side) * (row count of every other side)

Each table's part is described by a ``section``: the grouping attributes it supplies and the
measures it sums. ``combine`` collapses a section with attributes, map-side, to one row per
``(user_id, attributes)`` holding its row count and, per measure, the sum and the number of non-NULL
values; the sections without attributes are unioned and reduced in one aggregation to a per-user
vector. The collapsed parts are joined on ``user_id``, every sum is scaled by the row counts of the
other parts, and the final aggregation uses ``rows``, ``total`` and ``mean``. The results are
exact, up to the order of floating-point additions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = "rows__"
# Joined-row counts are products of per-table counts: a respondent with many rows in several
# tables stands for more pairings than a 64-bit integer holds, so weights are exact decimals.
COUNT = "decimal(38,0)"


def _measure_map(measures: Mapping[str, Column | str] | Iterable[str]) -> dict[str, Column]:
    if isinstance(measures, Mapping):
        items = measures.items()
    else:
        items = ((m, m) for m in measures)
    return {name: (F.col(expr) if isinstance(expr, str) else expr) for name, expr in items}


@dataclass(frozen=True)
class Section:
    """One table's part in a joint aggregate: its rows, grouping attributes and measures."""

    df: DataFrame
    by: tuple
    measures: dict
    key: str = "user_id"
    where: Column | None = None

    def rows(self) -> DataFrame:
        return self.df if self.where is None else self.df.where(self.where)

    def collapse(self) -> DataFrame:
        """One row per ``(key, *by)``: its row count, and per measure the sum and the count of
        non-NULL values. Partial aggregation runs before the shuffle, so repeated keys shrink on
        the map side."""
        aggs = [F.count(F.lit(1)).alias(ROWS)]
        for name, expr in self.measures.items():
            aggs.append(F.sum(expr.cast("double")).alias(f"{name}__sum"))
            aggs.append(F.count(expr).alias(f"{name}__n"))
        return self.rows().groupBy(self.key, *self.by).agg(*aggs)


def section(df: DataFrame, by: Iterable[str | Column] = (), measures=(), key: str = "user_id",
            where: Column | None = None) -> Section:
    """Describe a table's part in a joint aggregate (see ``combine``)."""
    return Section(df, tuple(by), _measure_map(measures), key, where)


def _per_user_vector(parts: list[Section], key: str) -> DataFrame:
    """Sections without grouping attributes, reduced together: the tables are unioned and one
    aggregation by ``key`` (combined map-side) gives each key's row count per section and the
    sums of every measure, so several tables cost a single shuffle. Keys missing from any
    section are dropped, as the inner join would drop them."""
    names = [name for s in parts for name in s.measures]
    if len(set(names)) != len(names):
        raise ValueError("measure names must differ across sections")
    frames = []
    for i, s in enumerate(parts):
        values = [(s.measures[n].cast("double") if n in s.measures else F.lit(None).cast("double")).alias(f"{n}__v")
                  for n in names]
        frames.append(s.rows().select(F.col(s.key).alias(key), F.lit(i).alias("part__"), *values))
    union = reduce(DataFrame.unionByName, frames)
    part = F.col("part__")
    aggs = [F.count_if(part == i).alias(f"{ROWS}{i}") for i in range(len(parts))]
    for i, s in enumerate(parts):
        for n in s.measures:
            aggs += [F.sum(F.when(part == i, F.col(f"{n}__v"))).alias(f"{n}__sum"),
                     F.count(F.when(part == i, F.col(f"{n}__v"))).alias(f"{n}__n")]
    vector = union.groupBy(key).agg(*aggs)
    counts = [F.col(f"{ROWS}{i}").cast(COUNT) for i in range(len(parts))]
    vector = vector.where(reduce(lambda a, b: a & b, [c > 0 for c in counts]))
    out = [F.col(key)]
    for i, s in enumerate(parts):
        others = reduce(lambda a, b: a * b, counts[:i] + counts[i + 1:], F.lit(1))
        for n in s.measures:
            out += [(F.col(f"{n}__sum") * others.cast("double")).alias(f"{n}__sum"),
                    (F.col(f"{n}__n").cast(COUNT) * others).alias(f"{n}__n")]
    out.append(reduce(lambda a, b: a * b, counts).alias(ROWS))
    return vector.select(*out)


def combine(*sections: Section | DataFrame, key: str = "user_id") -> DataFrame:
    """Inner-join sections on ``key`` and scale each section's sums by the row counts of the
    others. The result has the grouping attributes, ``rows__`` (joined rows it stands for) and
    the scaled ``<measure>__sum`` / ``<measure>__n`` columns.

    Sections with grouping attributes are collapsed per ``(key, attributes)``; those without are
    reduced together into one per-key vector with a single shuffle. A ready-collapsed DataFrame
    (``key``, attributes, ``rows__`` and sums) may also be passed."""
    plain = [s for s in sections if isinstance(s, Section) and not s.by]
    collapsed = [s.collapse() if isinstance(s, Section) else s for s in sections
                 if not (isinstance(s, Section) and not s.by)]
    if len(plain) > 1:
        collapsed.append(_per_user_vector(plain, key))
    else:
        collapsed += [s.collapse() for s in plain]
    if len(collapsed) == 1:
        return collapsed[0]
    renamed = [s.withColumnRenamed(ROWS, f"{ROWS}{i}") for i, s in enumerate(collapsed)]
    joined = reduce(lambda a, b: a.join(b, key), renamed)
    weights = [F.col(f"{ROWS}{i}").cast(COUNT) for i in range(len(collapsed))]

    def product(cols: list[Column]) -> Column:
        return reduce(lambda a, b: a * b, cols) if cols else F.lit(1).cast(COUNT)

    out = [F.col(key)]
    for i, s in enumerate(collapsed):
        others = product(weights[:i] + weights[i + 1:])
        for c in s.columns:
            if c in (key, ROWS):
                continue
            if c.endswith("__sum"):
                out.append((F.col(c) * others.cast("double")).alias(c))
            elif c.endswith("__n"):
                out.append((F.col(c).cast(COUNT) * others).alias(c))
            else:
                out.append(F.col(c))
    out.append(product(weights).alias(ROWS))
    return joined.select(*out)


def rows() -> Column:
    """Number of joined rows represented."""
    return F.sum(ROWS)


def total(measure: str) -> Column:
    """Sum of a measure over the joined rows; NULL when every value is NULL."""
    return F.sum(f"{measure}__sum")


def count(measure: str) -> Column:
    """Number of joined rows with a non-NULL measure."""
    return F.sum(f"{measure}__n")


def mean(measure: str) -> Column:
    """Mean of a measure over the joined rows, NULLs skipped; NULL when none remain."""
    return F.try_divide(F.sum(f"{measure}__sum"), F.sum(f"{measure}__n").cast("double"))
