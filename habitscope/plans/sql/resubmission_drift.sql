SELECT 'respondents' AS table_name, 'age' AS column_name, count(l.age - f.age) AS users,
       avg(CAST(l.age AS DOUBLE) - CAST(f.age AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM respondents) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM respondents) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'digital_behavior' AS table_name, 'daily_social_media_time' AS column_name, count(l.daily_social_media_time - f.daily_social_media_time) AS users,
       avg(CAST(l.daily_social_media_time AS DOUBLE) - CAST(f.daily_social_media_time AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM digital_behavior) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM digital_behavior) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'digital_behavior' AS table_name, 'number_of_notifications' AS column_name, count(l.number_of_notifications - f.number_of_notifications) AS users,
       avg(CAST(l.number_of_notifications AS DOUBLE) - CAST(f.number_of_notifications AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM digital_behavior) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM digital_behavior) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'digital_behavior' AS table_name, 'screen_time_before_sleep' AS column_name, count(l.screen_time_before_sleep - f.screen_time_before_sleep) AS users,
       avg(CAST(l.screen_time_before_sleep AS DOUBLE) - CAST(f.screen_time_before_sleep AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM digital_behavior) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM digital_behavior) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'digital_behavior' AS table_name, 'weekly_offline_hours' AS column_name, count(l.weekly_offline_hours - f.weekly_offline_hours) AS users,
       avg(CAST(l.weekly_offline_hours AS DOUBLE) - CAST(f.weekly_offline_hours AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM digital_behavior) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM digital_behavior) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'productivity' AS table_name, 'perceived_productivity_score' AS column_name, count(l.perceived_productivity_score - f.perceived_productivity_score) AS users,
       avg(CAST(l.perceived_productivity_score AS DOUBLE) - CAST(f.perceived_productivity_score AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM productivity) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM productivity) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'productivity' AS table_name, 'actual_productivity_score' AS column_name, count(l.actual_productivity_score - f.actual_productivity_score) AS users,
       avg(CAST(l.actual_productivity_score AS DOUBLE) - CAST(f.actual_productivity_score AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM productivity) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM productivity) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'productivity' AS table_name, 'job_satisfaction_score' AS column_name, count(l.job_satisfaction_score - f.job_satisfaction_score) AS users,
       avg(CAST(l.job_satisfaction_score AS DOUBLE) - CAST(f.job_satisfaction_score AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM productivity) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM productivity) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'productivity' AS table_name, 'productivity_score' AS column_name, count(l.productivity_score - f.productivity_score) AS users,
       avg(CAST(l.productivity_score AS DOUBLE) - CAST(f.productivity_score AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM productivity) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM productivity) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'productivity' AS table_name, 'focus_score' AS column_name, count(l.focus_score - f.focus_score) AS users,
       avg(CAST(l.focus_score AS DOUBLE) - CAST(f.focus_score AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM productivity) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM productivity) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'health_habits' AS table_name, 'stress_level' AS column_name, count(l.stress_level - f.stress_level) AS users,
       avg(CAST(l.stress_level AS DOUBLE) - CAST(f.stress_level AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM health_habits) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM health_habits) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'health_habits' AS table_name, 'sleep_hours' AS column_name, count(l.sleep_hours - f.sleep_hours) AS users,
       avg(CAST(l.sleep_hours AS DOUBLE) - CAST(f.sleep_hours AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM health_habits) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM health_habits) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'work_routine' AS table_name, 'days_feeling_burnout_per_month' AS column_name, count(l.days_feeling_burnout_per_month - f.days_feeling_burnout_per_month) AS users,
       avg(CAST(l.days_feeling_burnout_per_month AS DOUBLE) - CAST(f.days_feeling_burnout_per_month AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM work_routine) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM work_routine) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'work_routine' AS table_name, 'breaks_during_work' AS column_name, count(l.breaks_during_work - f.breaks_during_work) AS users,
       avg(CAST(l.breaks_during_work AS DOUBLE) - CAST(f.breaks_during_work AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM work_routine) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM work_routine) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'work_routine' AS table_name, 'work_hours_per_day' AS column_name, count(l.work_hours_per_day - f.work_hours_per_day) AS users,
       avg(CAST(l.work_hours_per_day AS DOUBLE) - CAST(f.work_hours_per_day AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM work_routine) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM work_routine) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'work_routine' AS table_name, 'stress_level' AS column_name, count(l.stress_level - f.stress_level) AS users,
       avg(CAST(l.stress_level AS DOUBLE) - CAST(f.stress_level AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM work_routine) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM work_routine) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'digital_wellbeing' AS table_name, 'uses_focus_apps' AS column_name, count(l.uses_focus_apps - f.uses_focus_apps) AS users,
       avg(CAST(l.uses_focus_apps AS DOUBLE) - CAST(f.uses_focus_apps AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM digital_wellbeing) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM digital_wellbeing) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
UNION ALL
SELECT 'digital_wellbeing' AS table_name, 'uses_wellbeing_apps' AS column_name, count(l.uses_wellbeing_apps - f.uses_wellbeing_apps) AS users,
       avg(CAST(l.uses_wellbeing_apps AS DOUBLE) - CAST(f.uses_wellbeing_apps AS DOUBLE)) AS mean_change
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM digital_wellbeing) f JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at) AS a, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS z FROM digital_wellbeing) l ON f.user_id = l.user_id AND f.a = 1 AND l.z = 1
WHERE f.submitted_at < l.submitted_at
