SELECT
  (SELECT 10 - avg(days_feeling_burnout_per_month) / 3.0 FROM work_routine) AS work_life_score,
  (SELECT avg(sleep_hours / 8 * 10) FROM health_habits) AS sleep_score,
  (SELECT avg(CASE WHEN dw.uses_focus_apps = 1 THEN p.perceived_productivity_score
                   ELSE p.perceived_productivity_score * 0.8 END)
     FROM digital_wellbeing dw JOIN productivity p ON dw.user_id = p.user_id) AS focus_score,
  (SELECT avg(10 - stress_level) FROM health_habits) AS stress_score
