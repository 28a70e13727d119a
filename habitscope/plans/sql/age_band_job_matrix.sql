SELECT CASE WHEN u.age < 25 THEN '18-24'
            WHEN u.age BETWEEN 25 AND 34 THEN '25-34'
            WHEN u.age BETWEEN 35 AND 44 THEN '35-44'
            WHEN u.age BETWEEN 45 AND 54 THEN '45-54'
            ELSE '55+' END AS age_group,
       u.job_type, count(*) AS rows, avg(p.actual_productivity_score) AS avg_productivity
FROM respondents u JOIN productivity p ON u.user_id = p.user_id
GROUP BY 1, 2
