SELECT CAST(0.5 * floor(d.screen_time_before_sleep / 0.5) AS DOUBLE) AS x_bin,
       CAST(floor(h.stress_level) AS DOUBLE) AS y_bin,
       count(*) AS count
FROM digital_behavior d JOIN health_habits h ON d.user_id = h.user_id
WHERE d.screen_time_before_sleep IS NOT NULL AND NOT isnan(d.screen_time_before_sleep)
  AND h.stress_level IS NOT NULL AND NOT isnan(h.stress_level)
GROUP BY 1, 2
