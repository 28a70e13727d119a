WITH log AS (SELECT l.*, recorded_at::DATE AS d, name FROM (SELECT DISTINCT s.usage_id, s.user_id, s.platform_id, s.estimated_time_spent, s.recorded_at, s.received_at
FROM social_platform_usage s
WHERE s.platform_id IN (SELECT platform_id FROM platforms)
  AND (s.estimated_time_spent IS NULL
       OR (NOT isnan(s.estimated_time_spent) AND s.estimated_time_spent BETWEEN 0 AND 1440))) l JOIN platforms USING (platform_id) WHERE user_id IS NOT NULL),
     used AS (SELECT d, name AS platform, user_id FROM log UNION ALL SELECT d, NULL, user_id FROM log),
     grid AS (SELECT unnest(generate_series((SELECT min(d) FROM log), (SELECT max(d) FROM log), INTERVAL 1 DAY))::DATE AS day, platform
              FROM (SELECT DISTINCT platform FROM used))
SELECT day, g.platform, count(*) FILTER (WHERE d = day) AS sessions, count(DISTINCT user_id) FILTER (WHERE d = day) AS active_day,
       count(DISTINCT user_id) FILTER (WHERE d > day - 7) AS active_week, count(DISTINCT user_id) AS active_month
FROM grid g LEFT JOIN used u ON u.platform IS NOT DISTINCT FROM g.platform AND d <= day AND d > day - 28
GROUP BY 1, 2
