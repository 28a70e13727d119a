SELECT u.job_type, w.days_feeling_burnout_per_month AS burnout_days, avg(h.stress_level) AS avg_stress
FROM respondents u
JOIN work_routine w ON u.user_id = w.user_id
JOIN health_habits h ON u.user_id = h.user_id
GROUP BY u.job_type, w.days_feeling_burnout_per_month
