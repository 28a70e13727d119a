"""Linear least squares from one aggregate: Spark reduces the rows to means and covariances, and the driver
solves a system as large as the number of columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The correlation matrix of columns that can be told apart has no smaller eigenvalue.
INDEPENDENT = 1e-10


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of some columns."""

    rows: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def aggregates(cls, columns: Sequence[str]) -> list[Column]:
        """What to aggregate; ``read`` takes the result. Covariances are centred as they are summed."""
        pairs = [F.covar_pop(a, b).alias(f"c{i}_{j}") for i, a in enumerate(columns) for j, b in enumerate(columns) if i <= j]
        return [F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)], *pairs]

    @classmethod
    def read(cls, row, n: int) -> Moments:
        value = lambda name: np.nan if row[name] is None else row[name]
        return cls(row["rows"], np.array([value(f"m{i}") for i in range(n)]), np.array([[value(f"c{min(i, j)}_{max(i, j)}") for j in range(n)] for i in range(n)]))

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        return cls.read(df.agg(*cls.aggregates(columns)).first(), len(columns))

    @classmethod
    def pooled(cls, parts: Sequence[Moments]) -> Moments | None:
        """The moments of the rows of all parts together; None without rows."""
        parts = [p for p in parts if p.rows]
        rows = sum(p.rows for p in parts)
        if not rows:
            return None
        means = sum(p.rows * p.means for p in parts) / rows
        return cls(rows, means, sum(p.rows * (p.covariances + np.outer(p.means - means, p.means - means)) for p in parts) / rows)


@dataclass(frozen=True)
class Fit:
    """A linear fit: intercept first, then a coefficient per column."""

    coefficients: np.ndarray
    std_errors: np.ndarray | None


def fit(moments: Moments) -> Fit | None:
    """The first column fitted by the others and an intercept; None if the solution is not unique. Standard
    errors need more rows than coefficients."""
    n, size = moments.rows, len(moments.means)
    spread = np.sqrt(np.diag(moments.covariances)[1:])
    if n < size or not np.all(spread > 0):
        return None
    correlation = moments.covariances[1:, 1:] / np.outer(spread, spread)
    if np.linalg.eigvalsh(correlation)[0] < INDEPENDENT:
        return None
    inverse = np.linalg.inv(correlation) / np.outer(spread, spread)
    slopes, centre = inverse @ moments.covariances[1:, 0], moments.means[1:]
    coefficients = np.append(moments.means[0] - slopes @ centre, slopes)
    if n == size:
        return Fit(coefficients, None)
    residual = max(0.0, moments.covariances[0, 0] - slopes @ moments.covariances[1:, 0]) / (n - size)
    return Fit(coefficients, np.sqrt(residual * np.append(1 + centre @ inverse @ centre, np.diag(inverse))))
