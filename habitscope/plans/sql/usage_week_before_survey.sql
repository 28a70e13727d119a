WITH log AS (SELECT DISTINCT s.usage_id, s.user_id, s.platform_id, s.estimated_time_spent, s.recorded_at, s.received_at
FROM social_platform_usage s
WHERE s.platform_id IN (SELECT platform_id FROM platforms)
  AND (s.estimated_time_spent IS NULL
       OR (NOT isnan(s.estimated_time_spent) AND s.estimated_time_spent BETWEEN 0 AND 1440))),
     asked AS (SELECT DISTINCT user_id, submitted_at, stress_level, sleep_hours FROM health_habits)
SELECT a.user_id, a.submitted_at, a.stress_level, a.sleep_hours, count(usage_id) AS sessions,
       coalesce(sum(estimated_time_spent), 0) AS minutes, count(DISTINCT platform_id) AS platforms
FROM asked a LEFT JOIN log l ON l.user_id = a.user_id AND l.recorded_at >= a.submitted_at - INTERVAL 168 HOUR AND l.recorded_at < a.submitted_at
GROUP BY ALL
