"""Order-aware, float-tolerant comparison of result rows."""

import datetime
import math


def normalise(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def _sort_key(row):
    key = []
    for v in row:
        if isinstance(v, float):
            v = "nan" if math.isnan(v) else round(v, 5)
        key.append((v is None, str(v)))
    return tuple(key)


def same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, expected, ordered: bool) -> None:
    got = [tuple(normalise(v) for v in r) for r in got]
    expected = [tuple(normalise(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got, expected = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(same_value(a, b) for a, b in zip(g, e)), (g, e)
