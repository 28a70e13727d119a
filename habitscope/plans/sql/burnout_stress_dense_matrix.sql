WITH m AS (
  SELECT u.job_type, w.days_feeling_burnout_per_month AS burnout_days, avg(h.stress_level) AS avg_stress,
         TRUE AS present
  FROM respondents u
  JOIN work_routine w ON u.user_id = w.user_id
  JOIN health_habits h ON u.user_id = h.user_id
  GROUP BY u.job_type, w.days_feeling_burnout_per_month
),
jobs AS (SELECT DISTINCT job_type FROM m),
days AS (SELECT DISTINCT burnout_days FROM m)
SELECT j.job_type, d.burnout_days,
       CASE WHEN m.present IS NULL THEN 0.0 ELSE m.avg_stress END AS avg_stress,
       coalesce(CAST(d.burnout_days AS VARCHAR), 'null') || ' days' AS day_label
FROM jobs j CROSS JOIN days d
LEFT JOIN m ON m.job_type IS NOT DISTINCT FROM j.job_type AND m.burnout_days IS NOT DISTINCT FROM d.burnout_days
