SELECT d.screen_time_before_sleep, h.stress_level
FROM digital_behavior d JOIN health_habits h ON d.user_id = h.user_id
