SELECT CAST(floor(coalesce(d.weekly_offline_hours, 0) + 0.5) AS BIGINT) AS offline_hours,
       avg(coalesce(p.perceived_productivity_score, 0)) AS avg_productivity
FROM digital_behavior d JOIN productivity p ON d.user_id = p.user_id
GROUP BY 1
ORDER BY 1
