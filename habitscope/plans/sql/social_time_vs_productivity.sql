SELECT u.user_id, d.daily_social_media_time, p.perceived_productivity_score
FROM respondents u
JOIN digital_behavior d ON u.user_id = d.user_id
JOIN productivity p ON u.user_id = p.user_id
