WITH d AS (SELECT DISTINCT * FROM social_platform_usage)
SELECT user_id, count(DISTINCT usage_id) AS sessions, count(DISTINCT platform_id) AS platforms_used,
       sum(estimated_time_spent) AS total_minutes,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM d WHERE user_id IS NOT NULL
GROUP BY user_id
