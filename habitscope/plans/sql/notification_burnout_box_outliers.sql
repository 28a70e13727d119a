WITH r AS (
  SELECT CASE WHEN d.number_of_notifications <= 50 THEN 'Low (0-50)'
              WHEN d.number_of_notifications <= 100 THEN 'Medium (51-100)'
              ELSE 'High (101+)' END AS band,
         d.number_of_notifications, w.days_feeling_burnout_per_month
  FROM digital_behavior d JOIN work_routine w ON d.user_id = w.user_id
  WHERE d.number_of_notifications IS NOT NULL AND w.days_feeling_burnout_per_month IS NOT NULL
),
s AS (
  SELECT band, quantile_cont(days_feeling_burnout_per_month, 0.25) AS q1,
         quantile_cont(days_feeling_burnout_per_month, 0.75) AS q3
  FROM r GROUP BY band
)
SELECT r.band, r.number_of_notifications, r.days_feeling_burnout_per_month
FROM r JOIN s ON r.band = s.band
WHERE r.days_feeling_burnout_per_month < s.q1 - 1.5 * (s.q3 - s.q1)
   OR r.days_feeling_burnout_per_month > s.q3 + 1.5 * (s.q3 - s.q1)
