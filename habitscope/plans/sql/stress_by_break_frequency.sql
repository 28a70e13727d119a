SELECT breaks_during_work AS breaks_per_day, count(*) AS count, avg(h.stress_level) AS avg_stress, avg(actual_productivity_score) AS avg_productivity
FROM work_routine w JOIN health_habits h USING (user_id) JOIN productivity p USING (user_id)
WHERE breaks_during_work IS NOT NULL AND h.stress_level IS NOT NULL AND actual_productivity_score IS NOT NULL
GROUP BY 1
