SELECT d.social_platform_preference, avg(p.job_satisfaction_score) AS avg_satisfaction
FROM digital_behavior d JOIN productivity p ON d.user_id = p.user_id
GROUP BY d.social_platform_preference
