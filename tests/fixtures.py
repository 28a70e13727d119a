"""Small hand-made survey tables. All rows are made up for the tests."""

import datetime

from habitscope.sources.schema import SCHEMAS
from habitscope.sources.tables import Tables

T0 = datetime.datetime(2025, 3, 1, 12, 0, 0)


def at(minutes: int) -> datetime.datetime:
    return T0 + datetime.timedelta(minutes=minutes)


def frame(spark, name, rows):
    """Rows as dicts keyed by column; absent columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def edge_tables(spark) -> Tables:
    """Five respondents small enough to work out by hand; respondent 5 has no respondents row."""
    respondents = [
        dict(user_id=1, age=24, gender="Female", job_type="A", submitted_at=at(0)),
        dict(user_id=2, age=25, gender="Male", job_type="A", submitted_at=at(1)),
        dict(user_id=3, age=54, gender="Other", job_type="B", submitted_at=at(2)),
        dict(user_id=4, age=None, gender=None, job_type="B", submitted_at=at(3)),
    ]
    behavior = [
        dict(user_id=1, daily_social_media_time=0.5, social_platform_preference="Chirpline",
             number_of_notifications=49, weekly_offline_hours=2.5, screen_time_before_sleep=1.0, submitted_at=at(0)),
        dict(user_id=2, daily_social_media_time=1.0, social_platform_preference=" chirpline ",
             number_of_notifications=50, weekly_offline_hours=3.25, screen_time_before_sleep=1.5, submitted_at=at(1)),
        dict(user_id=3, daily_social_media_time=3.0, social_platform_preference="Pictora",
             number_of_notifications=100, weekly_offline_hours=None, screen_time_before_sleep=float("nan"),
             submitted_at=at(2)),
        dict(user_id=4, daily_social_media_time=3.5, social_platform_preference=None,
             number_of_notifications=None, weekly_offline_hours=7.0, screen_time_before_sleep=2.0, submitted_at=at(3)),
        dict(user_id=5, daily_social_media_time=4.0, social_platform_preference="CHIRPLINE",
             number_of_notifications=200, weekly_offline_hours=7.0, screen_time_before_sleep=0.25, submitted_at=at(4)),
    ]
    productivity = [
        dict(user_id=1, perceived_productivity_score=8.0, actual_productivity_score=8.0, job_satisfaction_score=7.0,
             productivity_score=6.0, focus_score=5.0, submitted_at=at(0)),
        dict(user_id=2, perceived_productivity_score=None, actual_productivity_score=6.0, job_satisfaction_score=5.0,
             productivity_score=4.0, focus_score=None, submitted_at=at(1)),
        dict(user_id=3, perceived_productivity_score=5.0, actual_productivity_score=7.0, submitted_at=at(2)),
        dict(user_id=4, perceived_productivity_score=5.0, actual_productivity_score=7.0, submitted_at=at(3)),
        dict(user_id=5, perceived_productivity_score=6.0, actual_productivity_score=2.0, submitted_at=at(4)),
    ]
    health = [
        dict(user_id=1, stress_level=2.0, sleep_hours=8.0, submitted_at=at(0)),
        dict(user_id=2, stress_level=None, sleep_hours=6.0, submitted_at=at(1)),
        dict(user_id=3, stress_level=6.0, sleep_hours=None, submitted_at=at(2)),
        dict(user_id=4, stress_level=8.0, sleep_hours=4.0, submitted_at=at(3)),
        dict(user_id=5, stress_level=4.0, sleep_hours=6.0, submitted_at=at(4)),
    ]
    work = [
        dict(user_id=1, days_feeling_burnout_per_month=0, breaks_during_work=1, work_hours_per_day=8.0,
             stress_level=3.0, submitted_at=at(0)),
        dict(user_id=2, days_feeling_burnout_per_month=3, breaks_during_work=2, work_hours_per_day=9.0,
             stress_level=5.0, submitted_at=at(1)),
        dict(user_id=3, days_feeling_burnout_per_month=3, breaks_during_work=3, work_hours_per_day=None,
             submitted_at=at(2)),
        dict(user_id=4, days_feeling_burnout_per_month=6, breaks_during_work=None, work_hours_per_day=7.5,
             submitted_at=at(3)),
        dict(user_id=5, days_feeling_burnout_per_month=3, breaks_during_work=6, work_hours_per_day=10.0,
             submitted_at=at(4)),
    ]
    wellbeing = [
        dict(user_id=1, uses_focus_apps=1, uses_wellbeing_apps=1, submitted_at=at(0)),
        dict(user_id=2, uses_focus_apps=0, uses_wellbeing_apps=0, submitted_at=at(1)),
        dict(user_id=3, uses_focus_apps=None, uses_wellbeing_apps=None, submitted_at=at(2)),
        dict(user_id=4, uses_focus_apps=0, uses_wellbeing_apps=0, submitted_at=at(3)),
        dict(user_id=5, uses_focus_apps=1, uses_wellbeing_apps=1, submitted_at=at(4)),
    ]
    platforms = [dict(platform_id=1, name="Chirpline"), dict(platform_id=2, name="Pictora"),
                 dict(platform_id=3, name="Chirpline")]
    usage = [
        dict(usage_id=10, user_id=1, platform_id=1, estimated_time_spent=10.0, recorded_at=at(0), received_at=at(1)),
        dict(usage_id=10, user_id=1, platform_id=1, estimated_time_spent=10.0, recorded_at=at(0), received_at=at(1)),
        dict(usage_id=11, user_id=1, platform_id=3, estimated_time_spent=30.0, recorded_at=at(5), received_at=at(6)),
        dict(usage_id=12, user_id=None, platform_id=2, estimated_time_spent=None, recorded_at=at(7),
             received_at=at(60 * 24 * 3)),
        dict(usage_id=13, user_id=2, platform_id=9001, estimated_time_spent=5.0, recorded_at=at(8), received_at=at(9)),
        dict(usage_id=14, user_id=2, platform_id=2, estimated_time_spent=9999.0, recorded_at=at(9), received_at=at(10)),
    ]
    return Tables.of(spark, {
        "respondents": frame(spark, "respondents", respondents),
        "digital_behavior": frame(spark, "digital_behavior", behavior),
        "productivity": frame(spark, "productivity", productivity),
        "health_habits": frame(spark, "health_habits", health),
        "work_routine": frame(spark, "work_routine", work),
        "digital_wellbeing": frame(spark, "digital_wellbeing", wellbeing),
        "platforms": frame(spark, "platforms", platforms),
        "social_platform_usage": frame(spark, "social_platform_usage", usage),
    })
