WITH b AS (
  SELECT CASE WHEN w.work_hours_per_day IS NULL OR isnan(w.work_hours_per_day) THEN 'unknown'
              WHEN w.work_hours_per_day < 6 THEN 'under 6h'
              WHEN w.work_hours_per_day < 8 THEN '6-8h'
              WHEN w.work_hours_per_day < 10 THEN '8-10h'
              ELSE '10h+' END AS hours_band,
         w.days_feeling_burnout_per_month, h.stress_level
  FROM work_routine w JOIN health_habits h ON w.user_id = h.user_id
)
SELECT hours_band, count(*) AS rows, avg(days_feeling_burnout_per_month) AS avg_burnout_days,
       avg(stress_level) AS avg_stress
FROM b GROUP BY hours_band
ORDER BY CASE hours_band WHEN 'under 6h' THEN 0 WHEN '6-8h' THEN 1 WHEN '8-10h' THEN 2 WHEN '10h+' THEN 3 ELSE 4 END
