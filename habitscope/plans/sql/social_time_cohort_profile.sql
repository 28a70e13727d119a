SELECT CASE WHEN d.daily_social_media_time IS NULL OR isnan(d.daily_social_media_time) THEN 'unknown'
            WHEN d.daily_social_media_time < 1 THEN 'light'
            WHEN d.daily_social_media_time > 3 THEN 'heavy'
            ELSE 'moderate' END AS cohort,
       count(*) AS rows,
       avg(p.actual_productivity_score) AS avg_actual_productivity,
       avg(p.perceived_productivity_score) AS avg_perceived_productivity,
       avg(h.stress_level) AS avg_stress, avg(h.sleep_hours) AS avg_sleep
FROM digital_behavior d
JOIN productivity p ON d.user_id = p.user_id
JOIN health_habits h ON d.user_id = h.user_id
GROUP BY 1
