SELECT CAST(floor(d.weekly_offline_hours / 7.0) AS DOUBLE) AS x_bin,
       CAST(0.5 * floor(h.sleep_hours / 0.5) AS DOUBLE) AS y_bin,
       count(*) AS count
FROM digital_behavior d JOIN health_habits h ON d.user_id = h.user_id
WHERE d.weekly_offline_hours IS NOT NULL AND NOT isnan(d.weekly_offline_hours)
  AND h.sleep_hours IS NOT NULL AND NOT isnan(h.sleep_hours)
GROUP BY 1, 2
