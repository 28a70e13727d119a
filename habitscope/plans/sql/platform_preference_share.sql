WITH c AS (
  SELECT social_platform_preference, count(*) AS count FROM digital_behavior GROUP BY social_platform_preference
)
SELECT social_platform_preference, count, count * 100.0 / NULLIF((SELECT sum(count) FROM c), 0) AS percent
FROM c
