SELECT 'social_time_vs_productivity' AS pair, 'daily_social_media_time' AS x_column, 'perceived_productivity_score' AS y_column, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM (SELECT CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM (SELECT d.daily_social_media_time AS x, p.perceived_productivity_score AS y FROM respondents u JOIN digital_behavior d ON u.user_id = d.user_id JOIN productivity p ON u.user_id = p.user_id) WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(CAST(x AS DOUBLE)) AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'stress_vs_screen_time' AS pair, 'screen_time_before_sleep' AS x_column, 'stress_level' AS y_column, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM (SELECT CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM (SELECT d.screen_time_before_sleep AS x, h.stress_level AS y FROM digital_behavior d JOIN health_habits h ON d.user_id = h.user_id) WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(CAST(x AS DOUBLE)) AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'offline_vs_sleep' AS pair, 'daily_offline_hours' AS x_column, 'sleep_hours' AS y_column, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM (SELECT CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM (SELECT d.weekly_offline_hours / 7.0 AS x, h.sleep_hours AS y FROM digital_behavior d JOIN health_habits h ON d.user_id = h.user_id) WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(CAST(x AS DOUBLE)) AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'notifications_vs_burnout' AS pair, 'number_of_notifications' AS x_column, 'days_feeling_burnout_per_month' AS y_column, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM (SELECT CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM (SELECT d.number_of_notifications AS x, w.days_feeling_burnout_per_month AS y FROM digital_behavior d JOIN work_routine w ON d.user_id = w.user_id) WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(CAST(x AS DOUBLE)) AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'weekly_offline_vs_productivity' AS pair, 'weekly_offline_hours' AS x_column, 'perceived_productivity_score' AS y_column, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM (SELECT CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM (SELECT d.weekly_offline_hours AS x, p.perceived_productivity_score AS y FROM digital_behavior d JOIN productivity p ON d.user_id = p.user_id) WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(CAST(x AS DOUBLE)) AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'breaks_vs_stress' AS pair, 'breaks_per_day' AS x_column, 'stress_level' AS y_column, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM (SELECT CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM (SELECT w.breaks_during_work AS x, h.stress_level AS y FROM work_routine w JOIN health_habits h ON w.user_id = h.user_id JOIN productivity p ON w.user_id = p.user_id WHERE w.breaks_during_work IS NOT NULL AND h.stress_level IS NOT NULL AND p.actual_productivity_score IS NOT NULL) WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(CAST(x AS DOUBLE)) AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'breaks_vs_stress' AS pair, 'breaks_per_day' AS x_column, 'productivity_score' AS y_column, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM (SELECT CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM (SELECT w.breaks_during_work AS x, p.actual_productivity_score AS y FROM work_routine w JOIN health_habits h ON w.user_id = h.user_id JOIN productivity p ON w.user_id = p.user_id WHERE w.breaks_during_work IS NOT NULL AND h.stress_level IS NOT NULL AND p.actual_productivity_score IS NOT NULL) WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(CAST(x AS DOUBLE)) AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'age_productivity_scatter' AS pair, 'age' AS x_column, 'actual_productivity_score' AS y_column, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM (SELECT CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM (SELECT u.age AS x, p.actual_productivity_score AS y FROM respondents u JOIN productivity p ON u.user_id = p.user_id) WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(CAST(x AS DOUBLE)) AND NOT isnan(CAST(y AS DOUBLE)))
UNION ALL
SELECT 'sleep_productivity' AS pair, 'sleep_hours' AS x_column, 'productivity_score' AS y_column, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM (SELECT CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM (SELECT w.work_hours_per_day AS x, p.actual_productivity_score AS y FROM respondents u JOIN work_routine w ON u.user_id = w.user_id JOIN productivity p ON u.user_id = p.user_id WHERE w.work_hours_per_day IS NOT NULL AND p.actual_productivity_score IS NOT NULL) WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(CAST(x AS DOUBLE)) AND NOT isnan(CAST(y AS DOUBLE)))
