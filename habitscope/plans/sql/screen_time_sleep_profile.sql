WITH b AS (
  SELECT CASE WHEN d.screen_time_before_sleep IS NULL OR isnan(d.screen_time_before_sleep) THEN 'unknown'
              WHEN d.screen_time_before_sleep < 1 THEN 'under 1h'
              WHEN d.screen_time_before_sleep < 2 THEN '1-2h'
              WHEN d.screen_time_before_sleep < 4 THEN '2-4h'
              ELSE '4h+' END AS screen_band,
         h.sleep_hours, h.stress_level
  FROM digital_behavior d JOIN health_habits h ON d.user_id = h.user_id
)
SELECT screen_band, count(*) AS rows, avg(sleep_hours) AS avg_sleep, avg(stress_level) AS avg_stress
FROM b GROUP BY screen_band
ORDER BY CASE screen_band WHEN 'under 1h' THEN 0 WHEN '1-2h' THEN 1 WHEN '2-4h' THEN 2 WHEN '4h+' THEN 3 ELSE 4 END
