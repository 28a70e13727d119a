WITH b AS (SELECT breaks_during_work AS x, actual_productivity_score AS y FROM work_routine JOIN productivity USING (user_id)
           WHERE breaks_during_work IS NOT NULL AND actual_productivity_score IS NOT NULL AND NOT isnan(actual_productivity_score)),
     n AS (SELECT number_of_notifications::DOUBLE AS x, stress_level AS y FROM digital_behavior JOIN health_habits USING (user_id)
           WHERE number_of_notifications IS NOT NULL AND stress_level IS NOT NULL AND NOT isnan(stress_level)),
     s AS (SELECT floor(daily_social_media_time * 4) * 15 AS x, actual_productivity_score AS y
           FROM digital_behavior JOIN productivity USING (user_id)
           WHERE daily_social_media_time IS NOT NULL AND NOT isnan(daily_social_media_time)
             AND actual_productivity_score IS NOT NULL AND NOT isnan(actual_productivity_score))
SELECT 'break_productivity_gain' AS finding,
       (avg(y) FILTER (WHERE x >= 1) / avg(y) FILTER (WHERE x = 0) - 1) * 100 AS value, count(*) AS rows FROM b
UNION ALL
SELECT 'halved_notifications_stress', -regr_slope(y, x) * avg(x) / 2 / avg(y) * 100, count(*) FROM n
UNION ALL
SELECT 'best_social_minutes',
       (SELECT x FROM s WHERE x >= 0 GROUP BY x HAVING count(*) >= 0.01 * (SELECT count(*) FROM s) ORDER BY avg(y) DESC, x LIMIT 1),
       count(*) FROM s
