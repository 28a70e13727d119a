SELECT u.job_type, avg(d.daily_social_media_time) AS avg_usage
FROM respondents u JOIN digital_behavior d ON u.user_id = d.user_id
GROUP BY u.job_type
ORDER BY avg_usage DESC NULLS LAST, job_type ASC NULLS FIRST
