SELECT pl.name AS platform, count(*) AS sessions, sum(s.estimated_time_spent) AS total_minutes,
       quantile_cont(s.estimated_time_spent, 0.25) AS p25,
       quantile_cont(s.estimated_time_spent, 0.5) AS median,
       quantile_cont(s.estimated_time_spent, 0.75) AS p75
FROM social_platform_usage s JOIN platforms pl ON s.platform_id = pl.platform_id
GROUP BY pl.name
