SELECT w.breaks_during_work AS breaks_per_day, h.stress_level, p.actual_productivity_score AS productivity_score
FROM work_routine w
JOIN health_habits h ON w.user_id = h.user_id
JOIN productivity p ON w.user_id = p.user_id
WHERE w.breaks_during_work IS NOT NULL AND h.stress_level IS NOT NULL AND p.actual_productivity_score IS NOT NULL
