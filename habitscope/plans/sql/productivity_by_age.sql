SELECT u.age, avg(p.actual_productivity_score) AS avg_score
FROM respondents u JOIN productivity p ON u.user_id = p.user_id
GROUP BY u.age
ORDER BY u.age ASC NULLS FIRST
