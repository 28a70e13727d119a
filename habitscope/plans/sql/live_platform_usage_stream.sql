SELECT pl.name AS platform, avg(s.estimated_time_spent) AS minutes
FROM social_platform_usage s JOIN platforms pl ON s.platform_id = pl.platform_id
GROUP BY pl.name
