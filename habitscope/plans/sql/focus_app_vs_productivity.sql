SELECT dw.uses_focus_apps, avg(p.perceived_productivity_score) AS avg_perceived_productivity
FROM digital_wellbeing dw JOIN productivity p ON dw.user_id = p.user_id
GROUP BY dw.uses_focus_apps
