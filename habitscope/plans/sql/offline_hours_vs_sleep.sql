SELECT d.weekly_offline_hours / 7.0 AS daily_offline_hours, h.sleep_hours
FROM digital_behavior d JOIN health_habits h ON d.user_id = h.user_id
