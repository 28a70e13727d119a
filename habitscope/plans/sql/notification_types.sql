WITH b AS (
  SELECT user_id,
         CASE WHEN number_of_notifications < 50 THEN 'Low'
              WHEN number_of_notifications < 100 THEN 'Medium'
              WHEN number_of_notifications < 200 THEN 'High'
              ELSE 'Very High' END AS notification_type
  FROM digital_behavior
)
SELECT b.notification_type, count(*) AS count, avg(p.perceived_productivity_score) AS avg_productivity
FROM b JOIN productivity p ON b.user_id = p.user_id
GROUP BY b.notification_type
ORDER BY count DESC, notification_type ASC
