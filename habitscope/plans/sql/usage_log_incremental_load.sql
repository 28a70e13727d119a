SELECT DISTINCT s.usage_id, s.user_id, s.platform_id, s.estimated_time_spent, s.recorded_at, s.received_at
FROM social_platform_usage s
WHERE s.platform_id IN (SELECT platform_id FROM platforms)
  AND (s.estimated_time_spent IS NULL
       OR (NOT isnan(s.estimated_time_spent) AND s.estimated_time_spent BETWEEN 0 AND 1440))
