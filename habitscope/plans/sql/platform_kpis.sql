SELECT d.social_platform_preference AS platform,
       avg(d.daily_social_media_time) AS avg_usage,
       avg(p.perceived_productivity_score) AS avg_productivity,
       avg(h.stress_level) AS avg_stress
FROM digital_behavior d
JOIN respondents u ON d.user_id = u.user_id
JOIN productivity p ON d.user_id = p.user_id
JOIN health_habits h ON d.user_id = h.user_id
GROUP BY d.social_platform_preference
ORDER BY avg_productivity DESC NULLS LAST, platform ASC NULLS FIRST
