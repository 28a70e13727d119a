SELECT u.job_type, count(*) AS rows,
       avg(CASE WHEN dw.uses_focus_apps = 1 THEN 100.0 ELSE 0.0 END) AS focus_app_rate,
       avg(CASE WHEN dw.uses_wellbeing_apps = 1 THEN 100.0 ELSE 0.0 END) AS wellbeing_app_rate
FROM respondents u JOIN digital_wellbeing dw ON u.user_id = dw.user_id
GROUP BY u.job_type
