"""Declared schemas of the eight survey tables.

The six respondent tables hold one row per saved questionnaire section and share ``user_id``.
``platforms`` is a small dimension and ``social_platform_usage`` the large session log.
Every column is nullable and no key is assumed unique: resubmissions, exact repeats and orphans
are part of the data, so the analyses keep bag semantics.
"""

from __future__ import annotations

from pyspark.sql import types as T

RESPONDENT_TABLES = (
    "respondents",
    "digital_behavior",
    "productivity",
    "health_habits",
    "work_routine",
    "digital_wellbeing",
)
SECTION_TABLES = RESPONDENT_TABLES[1:]
ALL_TABLES = RESPONDENT_TABLES + ("platforms", "social_platform_usage")


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG, INT, DOUBLE, STRING, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "respondents": _schema(
        ("user_id", LONG), ("age", INT), ("gender", STRING), ("job_type", STRING), ("submitted_at", TS)
    ),
    "digital_behavior": _schema(
        ("user_id", LONG),
        ("daily_social_media_time", DOUBLE),
        ("social_platform_preference", STRING),
        ("number_of_notifications", INT),
        ("screen_time_before_sleep", DOUBLE),
        ("weekly_offline_hours", DOUBLE),
        ("submitted_at", TS),
    ),
    "productivity": _schema(
        ("user_id", LONG),
        ("perceived_productivity_score", DOUBLE),
        ("actual_productivity_score", DOUBLE),
        ("job_satisfaction_score", DOUBLE),
        ("productivity_score", DOUBLE),
        ("focus_score", DOUBLE),
        ("submitted_at", TS),
    ),
    "health_habits": _schema(
        ("user_id", LONG), ("stress_level", DOUBLE), ("sleep_hours", DOUBLE), ("submitted_at", TS)
    ),
    "work_routine": _schema(
        ("user_id", LONG),
        ("days_feeling_burnout_per_month", INT),
        ("breaks_during_work", INT),
        ("work_hours_per_day", DOUBLE),
        ("stress_level", DOUBLE),
        ("submitted_at", TS),
    ),
    "digital_wellbeing": _schema(
        ("user_id", LONG), ("uses_focus_apps", INT), ("uses_wellbeing_apps", INT), ("submitted_at", TS)
    ),
    "platforms": _schema(("platform_id", INT), ("name", STRING)),
    "social_platform_usage": _schema(
        ("usage_id", LONG),
        ("user_id", LONG),
        ("platform_id", INT),
        ("estimated_time_spent", DOUBLE),
        ("recorded_at", TS),
        ("received_at", TS),
    ),
}

# Columns only some analyses read, and which older exports may lack.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "productivity": ("productivity_score", "focus_score"),
    "work_routine": ("stress_level",),
    "digital_wellbeing": ("uses_wellbeing_apps",),
}

# Numeric measures of each respondent table (everything but the key and the timestamp).
MEASURES: dict[str, tuple[str, ...]] = {
    name: tuple(
        f.name
        for f in SCHEMAS[name].fields
        if f.name not in ("user_id", "submitted_at") and isinstance(f.dataType, (T.IntegerType, T.DoubleType))
    )
    for name in RESPONDENT_TABLES
}


def required_columns(table: str) -> tuple[str, ...]:
    optional = OPTIONAL_COLUMNS.get(table, ())
    return tuple(f.name for f in SCHEMAS[table].fields if f.name not in optional)
