SELECT dw.uses_focus_apps, count(*) AS rows,
       avg(p.perceived_productivity_score) AS avg_perceived_productivity,
       avg(p.actual_productivity_score) AS avg_actual_productivity,
       avg(h.stress_level) AS avg_stress, avg(h.sleep_hours) AS avg_sleep
FROM digital_wellbeing dw
JOIN productivity p ON dw.user_id = p.user_id
JOIN health_habits h ON dw.user_id = h.user_id
GROUP BY dw.uses_focus_apps
