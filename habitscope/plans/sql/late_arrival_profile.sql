SELECT pl.name AS platform, CAST(isodow(CAST(timezone('UTC', s.recorded_at) AS DATE)) AS INTEGER) AS weekday,
       count(*) AS sessions,
       count(*) FILTER (WHERE epoch_us(s.received_at) - epoch_us(s.recorded_at) > 24 * 3600000000) AS late_sessions,
       count(*) FILTER (WHERE epoch_us(s.received_at) - epoch_us(s.recorded_at) > 24 * 3600000000) * 100.0
         / count(*) AS late_share
FROM social_platform_usage s JOIN platforms pl ON s.platform_id = pl.platform_id
GROUP BY 1, 2
ORDER BY 1, 2
