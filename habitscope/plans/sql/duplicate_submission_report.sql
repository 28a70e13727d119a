SELECT 'respondents' AS table_name,
       (SELECT count(*) FROM respondents) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM respondents)) AS distinct_rows,
       (SELECT count(*) FROM respondents) - (SELECT count(*) FROM (SELECT DISTINCT * FROM respondents)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT user_id FROM respondents GROUP BY user_id
                              HAVING count(DISTINCT submitted_at) >= 2)) AS resubmitting_users
UNION ALL
SELECT 'digital_behavior' AS table_name,
       (SELECT count(*) FROM digital_behavior) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM digital_behavior)) AS distinct_rows,
       (SELECT count(*) FROM digital_behavior) - (SELECT count(*) FROM (SELECT DISTINCT * FROM digital_behavior)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT user_id FROM digital_behavior GROUP BY user_id
                              HAVING count(DISTINCT submitted_at) >= 2)) AS resubmitting_users
UNION ALL
SELECT 'productivity' AS table_name,
       (SELECT count(*) FROM productivity) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM productivity)) AS distinct_rows,
       (SELECT count(*) FROM productivity) - (SELECT count(*) FROM (SELECT DISTINCT * FROM productivity)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT user_id FROM productivity GROUP BY user_id
                              HAVING count(DISTINCT submitted_at) >= 2)) AS resubmitting_users
UNION ALL
SELECT 'health_habits' AS table_name,
       (SELECT count(*) FROM health_habits) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM health_habits)) AS distinct_rows,
       (SELECT count(*) FROM health_habits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM health_habits)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT user_id FROM health_habits GROUP BY user_id
                              HAVING count(DISTINCT submitted_at) >= 2)) AS resubmitting_users
UNION ALL
SELECT 'work_routine' AS table_name,
       (SELECT count(*) FROM work_routine) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM work_routine)) AS distinct_rows,
       (SELECT count(*) FROM work_routine) - (SELECT count(*) FROM (SELECT DISTINCT * FROM work_routine)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT user_id FROM work_routine GROUP BY user_id
                              HAVING count(DISTINCT submitted_at) >= 2)) AS resubmitting_users
UNION ALL
SELECT 'digital_wellbeing' AS table_name,
       (SELECT count(*) FROM digital_wellbeing) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM digital_wellbeing)) AS distinct_rows,
       (SELECT count(*) FROM digital_wellbeing) - (SELECT count(*) FROM (SELECT DISTINCT * FROM digital_wellbeing)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT user_id FROM digital_wellbeing GROUP BY user_id
                              HAVING count(DISTINCT submitted_at) >= 2)) AS resubmitting_users
