SELECT social_platform_preference, count(*) AS count
FROM digital_behavior
GROUP BY social_platform_preference
