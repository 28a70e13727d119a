"""Division of weighted points into groups with the least spread (k-means).

Starting centres come from many attempts on a bounded sample, each in a task of its own; the best are
then improved over all points. Only centres reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Points that the attempts are made on, and how many attempts there are.
SAMPLE, STARTS = 10_000, 24
#: The division is final when a further round would move at most this share of the weight.
SETTLED, MOST_ROUNDS = 0.001, 200


def _sampled(points: DataFrame, columns: Sequence[str], size: int) -> DataFrame:
    """About ``size`` points, chosen with a chance in proportion to their weight (priority sampling), with
    weights that stand for all points."""
    chance = (F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) + 1) / F.lit(float((1 << 40) + 1))
    ordered = points.select(*columns, "weight", (F.col("weight") / chance).alias("priority")).orderBy(F.desc("priority"), *columns)
    sample, rest = ordered.limit(size), ordered.offset(size).limit(1).agg(F.coalesce(F.max("priority"), F.lit(0.0)).alias("least"))
    return sample.crossJoin(rest).select(*columns, F.greatest("weight", "least").alias("weight"))


def _attempts(sample: DataFrame, columns: Sequence[str], k: int, starts: int) -> np.ndarray:
    """The centres of the attempt with the least spread over the sample."""
    def attempt(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pick = np.random.default_rng(int(key[0]))
        rows = rows.sort_values(list(columns))
        x, weight = rows[list(columns)].to_numpy(float), rows["weight"].to_numpy(float)
        distance = lambda c: ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        centres = x[pick.choice(len(x), 1, p=weight / weight.sum())]
        while len(centres) < k:  # far points are likelier to be the next centre
            far = weight * distance(centres).min(axis=1)
            if not far.sum():
                break
            centres = np.vstack([centres, x[pick.choice(len(x), 1, p=far / far.sum())]])
        for _ in range(300):
            away = distance(centres)
            own = away.argmin(axis=1)
            new = centres.copy()
            for j in range(len(centres)):
                part = own == j
                new[j] = np.average(x[part], axis=0, weights=weight[part]) if part.any() else x[(weight * away.min(axis=1)).argmax()]
            if np.allclose(new, centres, atol=1e-12):
                break
            centres = new
        spread = float((weight * distance(centres).min(axis=1)).sum())
        return pd.DataFrame({"start": [key[0]], "spread": [spread], "centres": [centres.ravel().tolist()]})

    tries = sample.select("*", F.explode(F.sequence(F.lit(1), F.lit(starts))).alias("start"))
    found = tries.groupBy("start").applyInPandas(attempt, "start int, spread double, centres array<double>")
    best = found.agg(F.min(F.struct("spread", "start", "centres"))["centres"]).first()[0]
    return np.array(best or []).reshape(-1, len(columns))


def nearest(columns: Sequence[str | Column], centres: np.ndarray) -> Column:
    """The number of the nearest centre, from 1; the first of equally near ones."""
    columns = [F.col(c) if isinstance(c, str) else c for c in columns]
    away = F.array(*[sum(((c - F.lit(float(x))) * (c - F.lit(float(x))) for c, x in zip(columns, centre, strict=True)), F.lit(0.0)) for centre in centres])
    return F.array_position(away, F.array_min(away)).cast("int")


def least_spread(points: DataFrame, columns: Sequence[str], k: int, starts: int = STARTS, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Centres that divide ``points`` (distinct, with a ``weight``) into ``k`` groups by nearness, and the
    groups' means. Fewer different points than ``k`` give as many groups as there are points."""
    centres = _attempts(_sampled(points, columns, sample), columns, k, starts)
    means = centres
    for _ in range(MOST_ROUNDS if len(centres) else 0):
        own, next_ = nearest(columns, centres), nearest(columns, means)
        moved = F.sum(F.when(own != next_, F.col("weight")).otherwise(0.0))
        away = sum(((F.col(c) - F.element_at(F.array(*[F.lit(float(m)) for m in means[:, i]]), next_)) ** 2 for i, c in enumerate(columns)), F.lit(0.0))
        sums = points.groupBy(next_.alias("group")).agg(F.sum("weight").alias("weight"), moved.alias("moved"), F.max(F.struct(away.alias("away"), *columns)).alias("far"),
                                                        *[F.sum(F.col(c) * F.col("weight")).alias(c) for c in columns]).collect()
        full = len(sums) == len(means)
        if full and centres is not means and sum(r["moved"] for r in sums) <= SETTLED * sum(r["weight"] for r in sums):
            break
        centres, means = means, means.copy()
        for r in sums:
            means[r["group"] - 1] = [r[c] / r["weight"] for c in columns]
        if not full:  # a group without points starts anew at the point that fits its own worst
            empty = (set(range(1, len(means) + 1)) - {r["group"] for r in sums}).pop()
            means[empty - 1] = [max(sums, key=lambda r: r["far"]["away"])["far"][c] for c in columns]
    return centres, means
