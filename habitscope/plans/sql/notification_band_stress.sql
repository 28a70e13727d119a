SELECT CASE WHEN d.number_of_notifications < 50 THEN 'Low'
            WHEN d.number_of_notifications < 100 THEN 'Medium'
            WHEN d.number_of_notifications < 200 THEN 'High'
            ELSE 'Very High' END AS notification_type,
       count(*) AS count, avg(h.stress_level) AS avg_stress, avg(h.sleep_hours) AS avg_sleep
FROM digital_behavior d JOIN health_habits h ON d.user_id = h.user_id
GROUP BY 1
ORDER BY count DESC, notification_type ASC
