WITH latest_respondents AS (SELECT DISTINCT ON (user_id) * FROM respondents ORDER BY user_id, submitted_at DESC),
     latest_digital_behavior AS (SELECT DISTINCT ON (user_id) * FROM digital_behavior ORDER BY user_id, submitted_at DESC),
     latest_productivity AS (SELECT DISTINCT ON (user_id) * FROM productivity ORDER BY user_id, submitted_at DESC),
     latest_health_habits AS (SELECT DISTINCT ON (user_id) * FROM health_habits ORDER BY user_id, submitted_at DESC),
     latest_work_routine AS (SELECT DISTINCT ON (user_id) * FROM work_routine ORDER BY user_id, submitted_at DESC),
     latest_digital_wellbeing AS (SELECT DISTINCT ON (user_id) * FROM digital_wellbeing ORDER BY user_id, submitted_at DESC)
SELECT 'respondents' AS table_name, 'age' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(age::DOUBLE) OR age < 0 OR age > 120) AS cleared,
       count(CASE WHEN NOT (isnan(age::DOUBLE) OR age < 0 OR age > 120) THEN age END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(age::DOUBLE) OR age < 0 OR age > 120) THEN age END) AS distinct_values
FROM latest_respondents
UNION ALL
SELECT 'respondents' AS table_name, 'gender' AS column_name, count(*) AS rows, 0 AS cleared,
       count(lower(regexp_replace(gender, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'))) AS filled, count(DISTINCT lower(regexp_replace(gender, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'))) AS distinct_values
FROM latest_respondents
UNION ALL
SELECT 'respondents' AS table_name, 'job_type' AS column_name, count(*) AS rows, 0 AS cleared,
       count(lower(regexp_replace(job_type, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'))) AS filled, count(DISTINCT lower(regexp_replace(job_type, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'))) AS distinct_values
FROM latest_respondents
UNION ALL
SELECT 'digital_behavior' AS table_name, 'daily_social_media_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(daily_social_media_time::DOUBLE) OR daily_social_media_time < 0 OR daily_social_media_time > 24) AS cleared,
       count(CASE WHEN NOT (isnan(daily_social_media_time::DOUBLE) OR daily_social_media_time < 0 OR daily_social_media_time > 24) THEN daily_social_media_time END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(daily_social_media_time::DOUBLE) OR daily_social_media_time < 0 OR daily_social_media_time > 24) THEN daily_social_media_time END) AS distinct_values
FROM latest_digital_behavior
UNION ALL
SELECT 'digital_behavior' AS table_name, 'social_platform_preference' AS column_name, count(*) AS rows, 0 AS cleared,
       count(lower(regexp_replace(social_platform_preference, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'))) AS filled, count(DISTINCT lower(regexp_replace(social_platform_preference, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g'))) AS distinct_values
FROM latest_digital_behavior
UNION ALL
SELECT 'digital_behavior' AS table_name, 'number_of_notifications' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(number_of_notifications::DOUBLE) OR number_of_notifications < 0) AS cleared,
       count(CASE WHEN NOT (isnan(number_of_notifications::DOUBLE) OR number_of_notifications < 0) THEN number_of_notifications END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(number_of_notifications::DOUBLE) OR number_of_notifications < 0) THEN number_of_notifications END) AS distinct_values
FROM latest_digital_behavior
UNION ALL
SELECT 'digital_behavior' AS table_name, 'screen_time_before_sleep' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(screen_time_before_sleep::DOUBLE) OR screen_time_before_sleep < 0 OR screen_time_before_sleep > 24) AS cleared,
       count(CASE WHEN NOT (isnan(screen_time_before_sleep::DOUBLE) OR screen_time_before_sleep < 0 OR screen_time_before_sleep > 24) THEN screen_time_before_sleep END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(screen_time_before_sleep::DOUBLE) OR screen_time_before_sleep < 0 OR screen_time_before_sleep > 24) THEN screen_time_before_sleep END) AS distinct_values
FROM latest_digital_behavior
UNION ALL
SELECT 'digital_behavior' AS table_name, 'weekly_offline_hours' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(weekly_offline_hours::DOUBLE) OR weekly_offline_hours < 0 OR weekly_offline_hours > 168) AS cleared,
       count(CASE WHEN NOT (isnan(weekly_offline_hours::DOUBLE) OR weekly_offline_hours < 0 OR weekly_offline_hours > 168) THEN weekly_offline_hours END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(weekly_offline_hours::DOUBLE) OR weekly_offline_hours < 0 OR weekly_offline_hours > 168) THEN weekly_offline_hours END) AS distinct_values
FROM latest_digital_behavior
UNION ALL
SELECT 'productivity' AS table_name, 'perceived_productivity_score' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(perceived_productivity_score::DOUBLE) OR perceived_productivity_score < 0 OR perceived_productivity_score > 10) AS cleared,
       count(CASE WHEN NOT (isnan(perceived_productivity_score::DOUBLE) OR perceived_productivity_score < 0 OR perceived_productivity_score > 10) THEN perceived_productivity_score END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(perceived_productivity_score::DOUBLE) OR perceived_productivity_score < 0 OR perceived_productivity_score > 10) THEN perceived_productivity_score END) AS distinct_values
FROM latest_productivity
UNION ALL
SELECT 'productivity' AS table_name, 'actual_productivity_score' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(actual_productivity_score::DOUBLE) OR actual_productivity_score < 0 OR actual_productivity_score > 10) AS cleared,
       count(CASE WHEN NOT (isnan(actual_productivity_score::DOUBLE) OR actual_productivity_score < 0 OR actual_productivity_score > 10) THEN actual_productivity_score END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(actual_productivity_score::DOUBLE) OR actual_productivity_score < 0 OR actual_productivity_score > 10) THEN actual_productivity_score END) AS distinct_values
FROM latest_productivity
UNION ALL
SELECT 'productivity' AS table_name, 'job_satisfaction_score' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(job_satisfaction_score::DOUBLE) OR job_satisfaction_score < 0 OR job_satisfaction_score > 10) AS cleared,
       count(CASE WHEN NOT (isnan(job_satisfaction_score::DOUBLE) OR job_satisfaction_score < 0 OR job_satisfaction_score > 10) THEN job_satisfaction_score END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(job_satisfaction_score::DOUBLE) OR job_satisfaction_score < 0 OR job_satisfaction_score > 10) THEN job_satisfaction_score END) AS distinct_values
FROM latest_productivity
UNION ALL
SELECT 'productivity' AS table_name, 'productivity_score' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(productivity_score::DOUBLE) OR productivity_score < 0 OR productivity_score > 10) AS cleared,
       count(CASE WHEN NOT (isnan(productivity_score::DOUBLE) OR productivity_score < 0 OR productivity_score > 10) THEN productivity_score END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(productivity_score::DOUBLE) OR productivity_score < 0 OR productivity_score > 10) THEN productivity_score END) AS distinct_values
FROM latest_productivity
UNION ALL
SELECT 'productivity' AS table_name, 'focus_score' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(focus_score::DOUBLE) OR focus_score < 0 OR focus_score > 10) AS cleared,
       count(CASE WHEN NOT (isnan(focus_score::DOUBLE) OR focus_score < 0 OR focus_score > 10) THEN focus_score END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(focus_score::DOUBLE) OR focus_score < 0 OR focus_score > 10) THEN focus_score END) AS distinct_values
FROM latest_productivity
UNION ALL
SELECT 'health_habits' AS table_name, 'stress_level' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(stress_level::DOUBLE) OR stress_level < 1 OR stress_level > 10) AS cleared,
       count(CASE WHEN NOT (isnan(stress_level::DOUBLE) OR stress_level < 1 OR stress_level > 10) THEN stress_level END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(stress_level::DOUBLE) OR stress_level < 1 OR stress_level > 10) THEN stress_level END) AS distinct_values
FROM latest_health_habits
UNION ALL
SELECT 'health_habits' AS table_name, 'sleep_hours' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(sleep_hours::DOUBLE) OR sleep_hours < 0 OR sleep_hours > 24) AS cleared,
       count(CASE WHEN NOT (isnan(sleep_hours::DOUBLE) OR sleep_hours < 0 OR sleep_hours > 24) THEN sleep_hours END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(sleep_hours::DOUBLE) OR sleep_hours < 0 OR sleep_hours > 24) THEN sleep_hours END) AS distinct_values
FROM latest_health_habits
UNION ALL
SELECT 'work_routine' AS table_name, 'days_feeling_burnout_per_month' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(days_feeling_burnout_per_month::DOUBLE) OR days_feeling_burnout_per_month < 0 OR days_feeling_burnout_per_month > 31) AS cleared,
       count(CASE WHEN NOT (isnan(days_feeling_burnout_per_month::DOUBLE) OR days_feeling_burnout_per_month < 0 OR days_feeling_burnout_per_month > 31) THEN days_feeling_burnout_per_month END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(days_feeling_burnout_per_month::DOUBLE) OR days_feeling_burnout_per_month < 0 OR days_feeling_burnout_per_month > 31) THEN days_feeling_burnout_per_month END) AS distinct_values
FROM latest_work_routine
UNION ALL
SELECT 'work_routine' AS table_name, 'breaks_during_work' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(breaks_during_work::DOUBLE) OR breaks_during_work < 0) AS cleared,
       count(CASE WHEN NOT (isnan(breaks_during_work::DOUBLE) OR breaks_during_work < 0) THEN breaks_during_work END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(breaks_during_work::DOUBLE) OR breaks_during_work < 0) THEN breaks_during_work END) AS distinct_values
FROM latest_work_routine
UNION ALL
SELECT 'work_routine' AS table_name, 'work_hours_per_day' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(work_hours_per_day::DOUBLE) OR work_hours_per_day < 0 OR work_hours_per_day > 24) AS cleared,
       count(CASE WHEN NOT (isnan(work_hours_per_day::DOUBLE) OR work_hours_per_day < 0 OR work_hours_per_day > 24) THEN work_hours_per_day END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(work_hours_per_day::DOUBLE) OR work_hours_per_day < 0 OR work_hours_per_day > 24) THEN work_hours_per_day END) AS distinct_values
FROM latest_work_routine
UNION ALL
SELECT 'work_routine' AS table_name, 'stress_level' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(stress_level::DOUBLE) OR stress_level < 1 OR stress_level > 10) AS cleared,
       count(CASE WHEN NOT (isnan(stress_level::DOUBLE) OR stress_level < 1 OR stress_level > 10) THEN stress_level END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(stress_level::DOUBLE) OR stress_level < 1 OR stress_level > 10) THEN stress_level END) AS distinct_values
FROM latest_work_routine
UNION ALL
SELECT 'digital_wellbeing' AS table_name, 'uses_focus_apps' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(uses_focus_apps::DOUBLE) OR uses_focus_apps < 0 OR uses_focus_apps > 1) AS cleared,
       count(CASE WHEN NOT (isnan(uses_focus_apps::DOUBLE) OR uses_focus_apps < 0 OR uses_focus_apps > 1) THEN uses_focus_apps END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(uses_focus_apps::DOUBLE) OR uses_focus_apps < 0 OR uses_focus_apps > 1) THEN uses_focus_apps END) AS distinct_values
FROM latest_digital_wellbeing
UNION ALL
SELECT 'digital_wellbeing' AS table_name, 'uses_wellbeing_apps' AS column_name, count(*) AS rows, count(*) FILTER (WHERE isnan(uses_wellbeing_apps::DOUBLE) OR uses_wellbeing_apps < 0 OR uses_wellbeing_apps > 1) AS cleared,
       count(CASE WHEN NOT (isnan(uses_wellbeing_apps::DOUBLE) OR uses_wellbeing_apps < 0 OR uses_wellbeing_apps > 1) THEN uses_wellbeing_apps END) AS filled, count(DISTINCT CASE WHEN NOT (isnan(uses_wellbeing_apps::DOUBLE) OR uses_wellbeing_apps < 0 OR uses_wellbeing_apps > 1) THEN uses_wellbeing_apps END) AS distinct_values
FROM latest_digital_wellbeing
