SELECT pl.name AS platform, CAST(isodow(CAST(timezone('UTC', s.recorded_at) AS DATE)) AS INTEGER) AS weekday,
       count(*) AS sessions, avg(s.estimated_time_spent) AS avg_minutes
FROM social_platform_usage s JOIN platforms pl ON s.platform_id = pl.platform_id
GROUP BY 1, 2
ORDER BY 1, 2
