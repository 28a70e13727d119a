SELECT d.weekly_offline_hours, p.perceived_productivity_score
FROM digital_behavior d JOIN productivity p ON d.user_id = p.user_id
