SELECT 'respondents' AS table_name, 'age' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE age IS NULL) AS null_count,
       count(*) FILTER (WHERE age IS NOT NULL AND (isnan(CAST(age AS DOUBLE)) OR CAST(age AS DOUBLE) < 0 OR CAST(age AS DOUBLE) > 120)) AS invalid_count
FROM respondents
UNION ALL
SELECT 'digital_behavior' AS table_name, 'daily_social_media_time' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE daily_social_media_time IS NULL) AS null_count,
       count(*) FILTER (WHERE daily_social_media_time IS NOT NULL AND (isnan(CAST(daily_social_media_time AS DOUBLE)) OR CAST(daily_social_media_time AS DOUBLE) < 0 OR CAST(daily_social_media_time AS DOUBLE) > 24)) AS invalid_count
FROM digital_behavior
UNION ALL
SELECT 'digital_behavior' AS table_name, 'number_of_notifications' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE number_of_notifications IS NULL) AS null_count,
       count(*) FILTER (WHERE number_of_notifications IS NOT NULL AND (isnan(CAST(number_of_notifications AS DOUBLE)) OR CAST(number_of_notifications AS DOUBLE) < 0)) AS invalid_count
FROM digital_behavior
UNION ALL
SELECT 'digital_behavior' AS table_name, 'screen_time_before_sleep' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE screen_time_before_sleep IS NULL) AS null_count,
       count(*) FILTER (WHERE screen_time_before_sleep IS NOT NULL AND (isnan(CAST(screen_time_before_sleep AS DOUBLE)) OR CAST(screen_time_before_sleep AS DOUBLE) < 0 OR CAST(screen_time_before_sleep AS DOUBLE) > 24)) AS invalid_count
FROM digital_behavior
UNION ALL
SELECT 'digital_behavior' AS table_name, 'weekly_offline_hours' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE weekly_offline_hours IS NULL) AS null_count,
       count(*) FILTER (WHERE weekly_offline_hours IS NOT NULL AND (isnan(CAST(weekly_offline_hours AS DOUBLE)) OR CAST(weekly_offline_hours AS DOUBLE) < 0 OR CAST(weekly_offline_hours AS DOUBLE) > 168)) AS invalid_count
FROM digital_behavior
UNION ALL
SELECT 'productivity' AS table_name, 'perceived_productivity_score' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE perceived_productivity_score IS NULL) AS null_count,
       count(*) FILTER (WHERE perceived_productivity_score IS NOT NULL AND (isnan(CAST(perceived_productivity_score AS DOUBLE)) OR CAST(perceived_productivity_score AS DOUBLE) < 0 OR CAST(perceived_productivity_score AS DOUBLE) > 10)) AS invalid_count
FROM productivity
UNION ALL
SELECT 'productivity' AS table_name, 'actual_productivity_score' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE actual_productivity_score IS NULL) AS null_count,
       count(*) FILTER (WHERE actual_productivity_score IS NOT NULL AND (isnan(CAST(actual_productivity_score AS DOUBLE)) OR CAST(actual_productivity_score AS DOUBLE) < 0 OR CAST(actual_productivity_score AS DOUBLE) > 10)) AS invalid_count
FROM productivity
UNION ALL
SELECT 'productivity' AS table_name, 'job_satisfaction_score' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE job_satisfaction_score IS NULL) AS null_count,
       count(*) FILTER (WHERE job_satisfaction_score IS NOT NULL AND (isnan(CAST(job_satisfaction_score AS DOUBLE)) OR CAST(job_satisfaction_score AS DOUBLE) < 0 OR CAST(job_satisfaction_score AS DOUBLE) > 10)) AS invalid_count
FROM productivity
UNION ALL
SELECT 'productivity' AS table_name, 'productivity_score' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE productivity_score IS NULL) AS null_count,
       count(*) FILTER (WHERE productivity_score IS NOT NULL AND (isnan(CAST(productivity_score AS DOUBLE)) OR CAST(productivity_score AS DOUBLE) < 0 OR CAST(productivity_score AS DOUBLE) > 10)) AS invalid_count
FROM productivity
UNION ALL
SELECT 'productivity' AS table_name, 'focus_score' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE focus_score IS NULL) AS null_count,
       count(*) FILTER (WHERE focus_score IS NOT NULL AND (isnan(CAST(focus_score AS DOUBLE)) OR CAST(focus_score AS DOUBLE) < 0 OR CAST(focus_score AS DOUBLE) > 10)) AS invalid_count
FROM productivity
UNION ALL
SELECT 'health_habits' AS table_name, 'stress_level' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE stress_level IS NULL) AS null_count,
       count(*) FILTER (WHERE stress_level IS NOT NULL AND (isnan(CAST(stress_level AS DOUBLE)) OR CAST(stress_level AS DOUBLE) < 1 OR CAST(stress_level AS DOUBLE) > 10)) AS invalid_count
FROM health_habits
UNION ALL
SELECT 'health_habits' AS table_name, 'sleep_hours' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE sleep_hours IS NULL) AS null_count,
       count(*) FILTER (WHERE sleep_hours IS NOT NULL AND (isnan(CAST(sleep_hours AS DOUBLE)) OR CAST(sleep_hours AS DOUBLE) < 0 OR CAST(sleep_hours AS DOUBLE) > 24)) AS invalid_count
FROM health_habits
UNION ALL
SELECT 'work_routine' AS table_name, 'days_feeling_burnout_per_month' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE days_feeling_burnout_per_month IS NULL) AS null_count,
       count(*) FILTER (WHERE days_feeling_burnout_per_month IS NOT NULL AND (isnan(CAST(days_feeling_burnout_per_month AS DOUBLE)) OR CAST(days_feeling_burnout_per_month AS DOUBLE) < 0 OR CAST(days_feeling_burnout_per_month AS DOUBLE) > 31)) AS invalid_count
FROM work_routine
UNION ALL
SELECT 'work_routine' AS table_name, 'breaks_during_work' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE breaks_during_work IS NULL) AS null_count,
       count(*) FILTER (WHERE breaks_during_work IS NOT NULL AND (isnan(CAST(breaks_during_work AS DOUBLE)) OR CAST(breaks_during_work AS DOUBLE) < 0)) AS invalid_count
FROM work_routine
UNION ALL
SELECT 'work_routine' AS table_name, 'work_hours_per_day' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE work_hours_per_day IS NULL) AS null_count,
       count(*) FILTER (WHERE work_hours_per_day IS NOT NULL AND (isnan(CAST(work_hours_per_day AS DOUBLE)) OR CAST(work_hours_per_day AS DOUBLE) < 0 OR CAST(work_hours_per_day AS DOUBLE) > 24)) AS invalid_count
FROM work_routine
UNION ALL
SELECT 'work_routine' AS table_name, 'stress_level' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE stress_level IS NULL) AS null_count,
       count(*) FILTER (WHERE stress_level IS NOT NULL AND (isnan(CAST(stress_level AS DOUBLE)) OR CAST(stress_level AS DOUBLE) < 1 OR CAST(stress_level AS DOUBLE) > 10)) AS invalid_count
FROM work_routine
UNION ALL
SELECT 'digital_wellbeing' AS table_name, 'uses_focus_apps' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE uses_focus_apps IS NULL) AS null_count,
       count(*) FILTER (WHERE uses_focus_apps IS NOT NULL AND (isnan(CAST(uses_focus_apps AS DOUBLE)) OR CAST(uses_focus_apps AS DOUBLE) < 0 OR CAST(uses_focus_apps AS DOUBLE) > 1)) AS invalid_count
FROM digital_wellbeing
UNION ALL
SELECT 'digital_wellbeing' AS table_name, 'uses_wellbeing_apps' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE uses_wellbeing_apps IS NULL) AS null_count,
       count(*) FILTER (WHERE uses_wellbeing_apps IS NOT NULL AND (isnan(CAST(uses_wellbeing_apps AS DOUBLE)) OR CAST(uses_wellbeing_apps AS DOUBLE) < 0 OR CAST(uses_wellbeing_apps AS DOUBLE) > 1)) AS invalid_count
FROM digital_wellbeing
UNION ALL
SELECT 'social_platform_usage' AS table_name, 'estimated_time_spent' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE estimated_time_spent IS NULL) AS null_count,
       count(*) FILTER (WHERE estimated_time_spent IS NOT NULL AND (isnan(CAST(estimated_time_spent AS DOUBLE)) OR CAST(estimated_time_spent AS DOUBLE) < 0 OR CAST(estimated_time_spent AS DOUBLE) > 1440)) AS invalid_count
FROM social_platform_usage
UNION ALL
SELECT 'social_platform_usage', 'platform_id', count(*),
       count(*) FILTER (WHERE platform_id IS NULL),
       count(*) FILTER (WHERE platform_id IS NOT NULL AND platform_id NOT IN (SELECT platform_id FROM platforms))
FROM social_platform_usage
