SELECT CASE WHEN u.age < 25 THEN '18-24'
            WHEN u.age BETWEEN 25 AND 34 THEN '25-34'
            WHEN u.age BETWEEN 35 AND 44 THEN '35-44'
            WHEN u.age BETWEEN 45 AND 54 THEN '45-54'
            ELSE '55+' END AS age_group,
       count(*) AS sessions, avg(s.estimated_time_spent) AS avg_minutes, count(DISTINCT s.user_id) AS users
FROM social_platform_usage s JOIN respondents u ON s.user_id = u.user_id
GROUP BY 1
ORDER BY 1
