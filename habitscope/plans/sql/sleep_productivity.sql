SELECT w.work_hours_per_day AS sleep_hours, p.actual_productivity_score AS productivity_score
FROM respondents u
JOIN work_routine w ON u.user_id = w.user_id
JOIN productivity p ON u.user_id = p.user_id
WHERE w.work_hours_per_day IS NOT NULL AND p.actual_productivity_score IS NOT NULL
