SELECT u.job_type, count(*) AS sessions, avg(s.estimated_time_spent) AS avg_minutes,
       count(DISTINCT s.user_id) AS users
FROM social_platform_usage s JOIN respondents u ON s.user_id = u.user_id
GROUP BY u.job_type
