"""Approximate queries against exact answers computed the slow way."""

import pytest
from pyspark.sql import functions as F

from habitscope.plans import operational, quality, usage
from habitscope.sources.schema import RESPONDENT_TABLES
from habitscope.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(request, spark, data_dir):
    folder = data_dir / request.param
    if not folder.exists():
        pytest.skip(f"no {request.param} tables")
    return load_tables(spark, str(folder))


def test_respondent_count_within_two_percent(t):
    got = dict(quality.respondent_count_approx(t).collect())
    assert set(got) == set(RESPONDENT_TABLES)
    for name in RESPONDENT_TABLES:
        exact = t[name].select("user_id").distinct().count()
        assert abs(got[name] - exact) <= 0.02 * exact


def test_platform_reach_within_five_percent(t):
    exact = {r[0]: (r[1], r[2]) for r in t.social_platform_usage.groupBy("platform_id").agg(
        F.count(F.lit(1)), F.count_distinct("user_id")).collect()}
    for r in usage.platform_reach_approx(t).collect():
        sessions, users = exact[r["platform_id"]]
        assert r["sessions"] == sessions
        assert abs(r["users"] - users) <= 0.05 * users


def _rank_ok(values, value, p, slack):
    """value occurs in values, and some occurrence's rank is within slack of p * n."""
    n = len(values)
    target = p * n
    ranks = [i for i, v in enumerate(values) if v == value]
    return ranks and min(abs(r - target) for r in ranks) <= slack * n + 1


def test_usage_percentiles_within_rank_bound(t):
    minutes = {}
    for r in t.social_platform_usage.where(F.col("estimated_time_spent").isNotNull()).select(
            "platform_id", "estimated_time_spent").collect():
        minutes.setdefault(r[0], []).append(r[1])
    for r in usage.platform_usage_percentiles_approx(t).collect():
        values = sorted(minutes.get(r["platform_id"], []))
        assert r["sessions"] == len(values)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            if values:
                assert _rank_ok(values, r[col], p, 0.01), (r["platform_id"], col)
            else:
                assert r[col] is None


def test_box_approx_quartiles_lie_within_the_rank_bound(t):
    from habitscope.plans.operational import notifications_vs_burnout
    values = {}
    for r in notifications_vs_burnout(t).collect():
        n, d = r
        if n is None or d is None:
            continue
        band = "Low (0-50)" if n <= 50 else "Medium (51-100)" if n <= 100 else "High (101+)"
        values.setdefault(band, []).append(float(d))
    exact = {r["band"]: r for r in operational.notification_burnout_box_summary(t).collect()}
    approx = {r["band"]: r for r in operational.notification_burnout_box_approx(t).collect()}
    assert set(exact) == set(approx) == set(values)
    for band, e in exact.items():
        a, data = approx[band], sorted(values[band])
        assert (a["count"], a["mean"]) == (e["count"], e["mean"])
        for p, q in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            position = p * (len(data) - 1)
            ranks = [i for i, v in enumerate(data) if v == a[q]]
            assert ranks and min(abs(i - position) for i in ranks) <= max(0.01 * len(data), 0.5), (band, q)
