"""Analyses of the usage log: one task's share of the rows does not grow with the log."""

import re

import pytest
from pyspark.sql import functions as F

from habitscope import session
from habitscope.plans import sessions
from habitscope.sources.tables import load_tables

from .compare import assert_same_rows


@pytest.fixture()
def tables(spark, data_dir):
    return load_tables(spark, str(data_dir / "sf0.001"))


def _dealt_to(df) -> set[int]:
    """Numbers of tasks to which the plan deals out respondents' rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(r"Exchange hashpartitioning\(user_id[^)]*, (\d+)\)", plan)}


def test_active_respondents_share_of_a_task(tables, monkeypatch):
    log = tables.social_platform_usage.dropDuplicates(["usage_id"])
    whole = sessions.active_respondents_daily(log, tables.platforms).collect()
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    n = -(-log.count() // 100)
    got = sessions.active_respondents_daily(log, tables.platforms)
    assert _dealt_to(got) == {n, 2 * n}
    assert_same_rows(got.collect(), whole, ordered=False)


def test_sittings_share_of_a_task(tables, monkeypatch):
    log = tables.social_platform_usage.dropDuplicates(["usage_id"])
    whole = sessions.usage_sittings(log).collect()
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    got = sessions.usage_sittings(log)
    assert _dealt_to(got) == {-(-log.count() // 100)}
    assert_same_rows(got.collect(), whole, ordered=False)
    assert got.agg(F.sum("sessions")).first()[0] == log.where("user_id IS NOT NULL").count()
