"""Small column helpers shared by the analyses. All are built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band(column: Column | str, rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """First-match banding: the label of the first true condition, else ``default``.

    A NULL input fails every comparison, so it falls through to ``default``.
    """
    rules = list(rules)
    expr = F.when(rules[0][0], F.lit(rules[0][1]))
    for cond, label in rules[1:]:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def notification_band(column: str = "number_of_notifications") -> Column:
    """Daily notification band: below 50 Low, below 100 Medium, below 200 High, else (or NULL) Very High."""
    c = F.col(column)
    return band(c, [(c < 50, "Low"), (c < 100, "Medium"), (c < 200, "High")], "Very High")


def age_band(column: str = "age") -> Column:
    """Age band: below 25 '18-24' (younger ages included), 25-34, 35-44, 45-54, else (or NULL) '55+'."""
    c = F.col(column)
    return band(
        c,
        [(c < 25, "18-24"), (c.between(25, 34), "25-34"), (c.between(35, 44), "35-44"), (c.between(45, 54), "45-54")],
        "55+",
    )


def rate(condition: Column) -> Column:
    """Percentage of all rows that satisfy ``condition``; NULL on no rows."""
    return F.try_divide(F.count_if(condition) * F.lit(100.0), F.count(F.lit(1)).cast("double"))


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates into a single record.

    Every input is a global aggregate and so has exactly one row; the cross join is a column append.
    """
    return reduce(lambda a, b: a.crossJoin(b), frames)


def round_half_up(column: Column | str) -> Column:
    """Round to the nearest integer with halves towards +infinity (2.5 -> 3, -2.5 -> -2)."""
    return F.floor(F.col(column) + F.lit(0.5)) if isinstance(column, str) else F.floor(column + F.lit(0.5))


def round_display(column: str, digits: int = 1) -> Column:
    """Round for display with halves away from zero, on the value's shortest decimal form."""
    return F.round(F.col(column), digits).alias(column)


def is_number(column: str) -> Column:
    """True when a value is neither NULL nor NaN."""
    c = F.col(column)
    return c.isNotNull() & ~F.isnan(c)


def utc_day(column: str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(column)) / F.lit(86_400_000_000)).cast("int"))


def clean_label(column: str) -> Column:
    """A text without surrounding white space (any that Unicode knows) and in lower case; NULL stays NULL."""
    return F.lower(F.regexp_replace(F.col(column), r"(?U)^\s+|\s+\z", ""))
