SELECT DISTINCT usage_id, platform_id, recorded_at, received_at,
       (epoch_us(received_at) - epoch_us(recorded_at)) / 3600000000.0 AS delay_hours
FROM social_platform_usage
WHERE epoch_us(received_at) - epoch_us(recorded_at) > 24 * 3600000000
