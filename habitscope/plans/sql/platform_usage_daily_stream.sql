WITH d AS (SELECT DISTINCT * FROM social_platform_usage)
SELECT platform_id, CAST(timezone('UTC', recorded_at) AS DATE) AS day, count(*) AS sessions,
       sum(estimated_time_spent) AS total_minutes
FROM d GROUP BY 1, 2
