"""Analyses of whole respondents, and the tables published from them, against direct computations on
made-up answers."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from habitscope import jobs
from habitscope.operators.clustering import least_spread
from habitscope.plans import habits, releases
from habitscope.plans.profiles import respondent_wide_profile
from habitscope.sources import sinks
from habitscope.sources.tables import load_tables

from .fixtures import edge_tables


def profile_of(spark, columns: dict):
    """A profile with the given columns (arrays), NULL for NaN."""
    names = list(columns)
    rows = [(i, *[None if v != v else float(v) for v in row]) for i, row in enumerate(zip(*columns.values(), strict=True))]
    return spark.createDataFrame(rows, "user_id long, " + ", ".join(f"{n} double" for n in names)).repartition(3)


def habit_values(seed: int, n: int) -> dict:
    pick = np.random.default_rng(seed)
    x = {c: pick.uniform(1, 10, n).round(2) for c in habits.HABITS}
    return {"actual_productivity_score": np.clip(5 + 0.3 * x["sleep_hours"] - 0.2 * x["stress_level"] + pick.normal(0, 0.5, n), 0, 10), **x}


def fitted(values: dict) -> tuple:
    x = np.column_stack([np.ones(len(values["sleep_hours"])), *[values[c] for c in habits.HABITS]])
    y = values["actual_productivity_score"]
    solution = np.linalg.lstsq(x, y, rcond=None)[0]
    free = len(y) - 9
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * ((y - x @ solution) ** 2).sum() / free) if free else None
    return solution, errors


@pytest.mark.parametrize("n", [9, 300])
def test_drivers_equal_a_least_squares_solver(spark, n):
    values = habit_values(1, n)
    odd = {c: np.append(v, [np.nan if c == "sleep_hours" else 5, 5, -3 if c == "stress_level" else 5]) for c, v in values.items()}
    odd["work_hours_per_day"][n + 1] = 90  # impossible
    got = {r["term"]: r for r in habits.productivity_drivers(profile_of(spark, odd)).collect()}
    solution, errors = fitted(values)
    for i, term in enumerate(("intercept", *habits.HABITS)):
        assert got[term]["coefficient"] == pytest.approx(solution[i], rel=1e-5, abs=1e-7) and got[term]["rows"] == n
        assert got[term]["std_error"] == (None if errors is None else pytest.approx(errors[i], rel=1e-6))
        assert got[term]["effect"] == (None if not i else pytest.approx(solution[i] * values[term].std(), rel=1e-5, abs=1e-7))


@pytest.mark.parametrize("fault", ["constant", "dependent", "few", "none"])
def test_drivers_without_a_unique_fit_are_null(spark, fault):
    values = habit_values(2, {"few": 8, "none": 1}.get(fault, 200))
    if fault == "constant":
        values["sleep_hours"][:] = 7.1
    elif fault == "dependent":
        values["sleep_hours"] = (values["stress_level"] + values["breaks_during_work"]) / 2
    profile = profile_of(spark, values)
    rows = habits.productivity_drivers(profile.limit(0) if fault == "none" else profile).collect()
    assert len(rows) == 9 and all(r["coefficient"] is r["std_error"] is r["effect"] is None for r in rows)
    assert {r["rows"] for r in rows} == {0 if fault == "none" else len(values["sleep_hours"])}


def spread(x: np.ndarray, labels: np.ndarray) -> float:
    return sum(((x[labels == j] - x[labels == j].mean(axis=0)) ** 2).sum() for j in np.unique(labels))


def test_segments_are_close_to_the_best_division(spark):
    pick = np.random.default_rng(5)
    small = pick.integers(0, 12, (9, 2)).astype(float)
    points = spark.createDataFrame([(*map(float, p), 1.0) for p in small], "a double, b double, weight double")
    centres, _ = least_spread(points, ("a", "b"), 3)
    labels = ((small[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    best = min(spread(small, np.array(way)) for way in itertools.product(range(3), repeat=len(small)))
    assert spread(small, labels) <= 1.05 * best + 1e-9


def test_segments_of_respondents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = {r["user_id"]: r["segment"] for r in jobs.respondent_segments(spark, folder).collect()}
    profile = respondent_wide_profile(load_tables(spark, folder)).where(habits.answered(*habits.TRAITS)).select("user_id", *habits.TRAITS).collect()
    x = np.array([r[1:] for r in profile], float)
    labels = np.array([found[r["user_id"]] for r in profile])
    assert len(found) == len(profile) and set(labels) == {1, 2, 3, 4}
    scaled = (x - x.mean(axis=0)) / x.std(axis=0)
    means = np.array([scaled[labels == j].mean(axis=0) for j in (1, 2, 3, 4)])
    nearest = ((scaled[:, None] - means[None]) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest != labels).mean() <= 0.01 and (np.diff(means[:, 0]) >= 0).all()
    best = np.inf
    for seed in range(40):  # plain k-means from many random starts
        own = np.random.default_rng(seed)
        centre = scaled[own.choice(len(scaled), 4, replace=False)]
        for _ in range(60):
            label = ((scaled[:, None] - centre[None]) ** 2).sum(axis=2).argmin(axis=1)
            centre = np.array([scaled[label == j].mean(axis=0) if (label == j).any() else centre[j] for j in range(4)])
        best = min(best, spread(scaled, label))
    assert spread(scaled, labels) <= 1.05 * best


def test_equal_answers_share_a_segment_and_few_answers_make_few(spark):
    values = {c: np.array([1, 1, 1, 2, 2, 3], float) for c in habits.TRAITS}
    found = [r["segment"] for r in habits.respondent_segments(profile_of(spark, values)).orderBy("user_id").collect()]
    assert found == [1, 1, 1, 2, 2, 3]
    assert habits.respondent_segments(profile_of(spark, values).limit(0)).count() == 0


def test_burnout_estimates(spark, data_dir):
    profile = respondent_wide_profile(load_tables(spark, str(data_dir / "sf0.01"))).cache()
    got = {r["user_id"]: r for r in habits.burnout_days_estimate(profile).collect()}
    assert len(got) == profile.count() and all(0 <= r["estimated_days"] <= 31 for r in got.values())
    rows = profile.where(habits.answered(*habits.SIGNS, "days_feeling_burnout_per_month")).select("user_id", "days_feeling_burnout_per_month", *habits.SIGNS).collect()
    y, x = np.array([r[1] for r in rows], float), np.array([[1, *r[2:]] for r in rows], float)
    linear = ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).mean()
    own = np.array([got[r["user_id"]]["estimated_days"] for r in rows])
    assert len(rows) >= 500 and ((y - own) ** 2).mean() <= 1.05 * linear
    # Another statement changes others' estimates only.
    user = rows[0]["user_id"]
    changed = profile.withColumn("days_feeling_burnout_per_month", F.when(F.col("user_id") == user, 31).otherwise(F.col("days_feeling_burnout_per_month")))
    again = {r["user_id"]: r["estimated_days"] for r in habits.burnout_days_estimate(changed).collect()}
    assert again[user] == got[user]["estimated_days"] and again != {u: r["estimated_days"] for u, r in got.items()}


def test_burnout_estimates_of_few_respondents(spark):
    profile = respondent_wide_profile(edge_tables(spark))
    got = {r["user_id"]: (r["stated_days"], r["estimated_days"]) for r in habits.burnout_days_estimate(profile).collect()}
    assert got == {1: (0, 15 / 4), 2: (3, 3.0), 3: (3, 3.0), 4: (6, 9 / 4), 5: (3, 3.0)}
    one = habits.burnout_days_estimate(profile.where("user_id = 1")).collect()
    assert [(r["stated_days"], r["estimated_days"]) for r in one] == [(0, None)]


def test_clean_survey_is_replaced_as_a_whole(spark, scratch, monkeypatch):
    t = edge_tables(spark)
    first = releases.clean_survey_build(t, scratch).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, releases.clean_survey_build(t, scratch).collect())) and len(first) == 21
    newest = sinks.latest_version(spark, scratch)
    assert load_tables(spark, newest, names=("digital_behavior",), register=False).digital_behavior.count() == 5
    assert [tuple(r) for r in spark.read.parquet(f"{newest}/cleared").select("user_id", "table_name", "column_name").collect()] == [(3, "digital_behavior", "screen_time_before_sleep")]
    monkeypatch.setattr(sinks, "mark", lambda *args: 1 / 0)  # a stop before the end
    with pytest.raises(ZeroDivisionError):
        releases.clean_survey_build(t, scratch)
    assert sinks.latest_version(spark, scratch) == newest


def test_release_reports_what_it_hides(spark, scratch):
    people = [("Female", "Nurse")] * 6 + [("Female", "Pilot")] * 2 + [("Female", "Cook")] * 3 + [("Male", "Nurse ")] * 4 + [("male", None)] * 5
    rows = [(i, True, 30, g, j) for i, (g, j) in enumerate(people)]
    profile = spark.createDataFrame(rows, "user_id long, has_profile boolean, age int, gender string, job_type string")
    answers = respondent_wide_profile(edge_tables(spark)).drop("has_profile", "age", "gender", "job_type")
    out = releases.anonymous_survey_release(profile.join(answers, "user_id", "left"), scratch)
    got = {(r["age_group"], r["gender"], r["job_type"]): r["count"] for r in out.groupBy("age_group", "gender", "job_type").count().collect()}
    assert got == {("25-34", "female", "nurse"): 6, ("25-34", "female", None): 5, ("25-34", "male", None): 9} and "user_id" not in out.columns
    assert [tuple(r) for r in spark.read.json(f"{sinks.latest_version(spark, scratch)}/report").select("left_out", "jobs_hidden").collect()] == [(0, 9)]


def test_withdrawal_leaves_no_row_anywhere(spark, scratch):
    t = edge_tables(spark)
    derived = f"{scratch}/profile"
    sinks.publish(respondent_wide_profile(t), derived)
    gone = spark.createDataFrame([(1,), (5,), (99,), (None,)], "user_id long")
    got = {r["table_name"]: (r["rows"], r["removed"], r["users"]) for r in releases.withdraw_respondents(t, gone, f"{scratch}/raw", (derived,)).collect()}
    assert got == {"respondents": (4, 1, 1), "social_platform_usage": (6, 3, 1), **{n: (5, 2, 2) for n in ("digital_behavior", "productivity", "health_habits", "work_routine", "digital_wellbeing")}}
    left = load_tables(spark, sinks.latest_version(spark, f"{scratch}/raw"), names=releases.WITHDRAWABLE, register=False)
    assert left.social_platform_usage.where("user_id is null").count() == 1
    again = releases.withdraw_respondents(left, gone, f"{scratch}/raw").collect()
    assert len(again) == 7 and all(r["removed"] == r["users"] == 0 for r in again)
    assert sorted(r["user_id"] for r in sinks.read_latest(spark, derived).collect()) == [2, 3, 4]
