SELECT 'respondents' AS table_name, 'age' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(age AS DOUBLE)) THEN NULL ELSE CAST(age AS DOUBLE) END AS v FROM respondents)
UNION ALL
SELECT 'digital_behavior' AS table_name, 'daily_social_media_time' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(daily_social_media_time AS DOUBLE)) THEN NULL ELSE CAST(daily_social_media_time AS DOUBLE) END AS v FROM digital_behavior)
UNION ALL
SELECT 'digital_behavior' AS table_name, 'number_of_notifications' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(number_of_notifications AS DOUBLE)) THEN NULL ELSE CAST(number_of_notifications AS DOUBLE) END AS v FROM digital_behavior)
UNION ALL
SELECT 'digital_behavior' AS table_name, 'screen_time_before_sleep' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(screen_time_before_sleep AS DOUBLE)) THEN NULL ELSE CAST(screen_time_before_sleep AS DOUBLE) END AS v FROM digital_behavior)
UNION ALL
SELECT 'digital_behavior' AS table_name, 'weekly_offline_hours' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(weekly_offline_hours AS DOUBLE)) THEN NULL ELSE CAST(weekly_offline_hours AS DOUBLE) END AS v FROM digital_behavior)
UNION ALL
SELECT 'productivity' AS table_name, 'perceived_productivity_score' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(perceived_productivity_score AS DOUBLE)) THEN NULL ELSE CAST(perceived_productivity_score AS DOUBLE) END AS v FROM productivity)
UNION ALL
SELECT 'productivity' AS table_name, 'actual_productivity_score' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(actual_productivity_score AS DOUBLE)) THEN NULL ELSE CAST(actual_productivity_score AS DOUBLE) END AS v FROM productivity)
UNION ALL
SELECT 'productivity' AS table_name, 'job_satisfaction_score' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(job_satisfaction_score AS DOUBLE)) THEN NULL ELSE CAST(job_satisfaction_score AS DOUBLE) END AS v FROM productivity)
UNION ALL
SELECT 'productivity' AS table_name, 'productivity_score' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(productivity_score AS DOUBLE)) THEN NULL ELSE CAST(productivity_score AS DOUBLE) END AS v FROM productivity)
UNION ALL
SELECT 'productivity' AS table_name, 'focus_score' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(focus_score AS DOUBLE)) THEN NULL ELSE CAST(focus_score AS DOUBLE) END AS v FROM productivity)
UNION ALL
SELECT 'health_habits' AS table_name, 'stress_level' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(stress_level AS DOUBLE)) THEN NULL ELSE CAST(stress_level AS DOUBLE) END AS v FROM health_habits)
UNION ALL
SELECT 'health_habits' AS table_name, 'sleep_hours' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(sleep_hours AS DOUBLE)) THEN NULL ELSE CAST(sleep_hours AS DOUBLE) END AS v FROM health_habits)
UNION ALL
SELECT 'work_routine' AS table_name, 'days_feeling_burnout_per_month' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(days_feeling_burnout_per_month AS DOUBLE)) THEN NULL ELSE CAST(days_feeling_burnout_per_month AS DOUBLE) END AS v FROM work_routine)
UNION ALL
SELECT 'work_routine' AS table_name, 'breaks_during_work' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(breaks_during_work AS DOUBLE)) THEN NULL ELSE CAST(breaks_during_work AS DOUBLE) END AS v FROM work_routine)
UNION ALL
SELECT 'work_routine' AS table_name, 'work_hours_per_day' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(work_hours_per_day AS DOUBLE)) THEN NULL ELSE CAST(work_hours_per_day AS DOUBLE) END AS v FROM work_routine)
UNION ALL
SELECT 'work_routine' AS table_name, 'stress_level' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(stress_level AS DOUBLE)) THEN NULL ELSE CAST(stress_level AS DOUBLE) END AS v FROM work_routine)
UNION ALL
SELECT 'digital_wellbeing' AS table_name, 'uses_focus_apps' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(uses_focus_apps AS DOUBLE)) THEN NULL ELSE CAST(uses_focus_apps AS DOUBLE) END AS v FROM digital_wellbeing)
UNION ALL
SELECT 'digital_wellbeing' AS table_name, 'uses_wellbeing_apps' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT CASE WHEN isnan(CAST(uses_wellbeing_apps AS DOUBLE)) THEN NULL ELSE CAST(uses_wellbeing_apps AS DOUBLE) END AS v FROM digital_wellbeing)
