WITH log AS (SELECT DISTINCT s.usage_id, s.user_id, s.platform_id, s.estimated_time_spent, s.recorded_at, s.received_at
FROM social_platform_usage s
WHERE s.platform_id IN (SELECT platform_id FROM platforms)
  AND (s.estimated_time_spent IS NULL
       OR (NOT isnan(s.estimated_time_spent) AND s.estimated_time_spent BETWEEN 0 AND 1440))),
     stated AS (SELECT DISTINCT ON (user_id) * FROM digital_behavior ORDER BY user_id, submitted_at DESC),
     hours AS (SELECT user_id, coalesce(sum(estimated_time_spent), 0) / 60 / count(DISTINCT recorded_at::DATE) AS logged_hours
               FROM log WHERE user_id IS NOT NULL GROUP BY 1),
     named AS (SELECT user_id, name, round(coalesce(sum(estimated_time_spent), 0), 3) AS minutes
               FROM log JOIN platforms USING (platform_id) WHERE user_id IS NOT NULL GROUP BY 1, 2),
     favourite AS (SELECT DISTINCT ON (user_id) user_id, name FROM named ORDER BY user_id, minutes DESC, name)
SELECT user_id, daily_social_media_time AS stated_hours, logged_hours, social_platform_preference AS stated_platform, name AS logged_platform,
       lower(regexp_replace(social_platform_preference, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = lower(trim(name)) AS same_platform
FROM stated JOIN hours USING (user_id) JOIN favourite USING (user_id)
