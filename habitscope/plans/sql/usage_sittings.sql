WITH log AS (SELECT DISTINCT s.usage_id, s.user_id, s.platform_id, s.estimated_time_spent, s.recorded_at, s.received_at
FROM social_platform_usage s
WHERE s.platform_id IN (SELECT platform_id FROM platforms)
  AND (s.estimated_time_spent IS NULL
       OR (NOT isnan(s.estimated_time_spent) AND s.estimated_time_spent BETWEEN 0 AND 1440))),
     spans AS (SELECT user_id, platform_id, recorded_at AS s,
                      recorded_at + to_microseconds(round(coalesce(estimated_time_spent, 0) * 60000000)::BIGINT) AS e
               FROM log WHERE user_id IS NOT NULL),
     reached AS (SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r FROM spans),
     numbered AS (SELECT *, sum(CASE WHEN r IS NULL OR s > r + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                              OVER (PARTITION BY user_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS number FROM reached)
SELECT user_id, min(s) AS started_at, max(e) AS ended_at, count(*) AS sessions, count(DISTINCT platform_id) AS platforms,
       sum(greatest(0, epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(r), epoch_us(s))))) / 60000000.0 AS minutes
FROM numbered GROUP BY user_id, number
