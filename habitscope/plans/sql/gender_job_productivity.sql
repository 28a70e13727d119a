SELECT u.gender, u.job_type, avg(p.actual_productivity_score) AS avg_productivity
FROM respondents u JOIN productivity p ON u.user_id = p.user_id
GROUP BY u.gender, u.job_type
