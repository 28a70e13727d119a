WITH s AS (SELECT avg(daily_social_media_time) AS a FROM digital_behavior),
     p AS (SELECT avg(job_satisfaction_score) AS a FROM productivity),
     d AS (SELECT avg(number_of_notifications) AS n, avg(weekly_offline_hours) AS o FROM digital_behavior),
     w AS (SELECT avg(days_feeling_burnout_per_month) AS b FROM work_routine),
     f AS (SELECT count(*) FILTER (WHERE uses_focus_apps = 1) * 100.0 / NULLIF(count(*), 0) AS r FROM digital_wellbeing),
     u AS (SELECT count(DISTINCT user_id) AS n FROM respondents)
SELECT 'avg_social_media_time' AS card, round(a, 1) AS value FROM s
UNION ALL SELECT 'avg_satisfaction', round(a, 1) FROM p
UNION ALL SELECT 'avg_notifications', round(n, 1) FROM d
UNION ALL SELECT 'avg_weekly_offline', round(o, 1) FROM d
UNION ALL SELECT 'avg_burnout_days', round(b, 1) FROM w
UNION ALL SELECT 'focus_app_usage_rate', CAST(floor(r + 0.5) AS DOUBLE) FROM f
UNION ALL SELECT 'total_users', CAST(n AS DOUBLE) FROM u
