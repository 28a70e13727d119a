SELECT 'digital_behavior' AS table_name,
       (SELECT count(*) FROM digital_behavior) AS rows,
       (SELECT count(DISTINCT user_id) FROM digital_behavior) AS distinct_users,
       (SELECT count(DISTINCT user_id) FROM digital_behavior WHERE user_id IS NOT NULL
          AND user_id NOT IN (SELECT user_id FROM respondents)) AS orphan_users,
       (SELECT count(DISTINCT user_id) FROM respondents
          WHERE user_id NOT IN (SELECT user_id FROM digital_behavior WHERE user_id IS NOT NULL)) AS missing_users
UNION ALL
SELECT 'productivity' AS table_name,
       (SELECT count(*) FROM productivity) AS rows,
       (SELECT count(DISTINCT user_id) FROM productivity) AS distinct_users,
       (SELECT count(DISTINCT user_id) FROM productivity WHERE user_id IS NOT NULL
          AND user_id NOT IN (SELECT user_id FROM respondents)) AS orphan_users,
       (SELECT count(DISTINCT user_id) FROM respondents
          WHERE user_id NOT IN (SELECT user_id FROM productivity WHERE user_id IS NOT NULL)) AS missing_users
UNION ALL
SELECT 'health_habits' AS table_name,
       (SELECT count(*) FROM health_habits) AS rows,
       (SELECT count(DISTINCT user_id) FROM health_habits) AS distinct_users,
       (SELECT count(DISTINCT user_id) FROM health_habits WHERE user_id IS NOT NULL
          AND user_id NOT IN (SELECT user_id FROM respondents)) AS orphan_users,
       (SELECT count(DISTINCT user_id) FROM respondents
          WHERE user_id NOT IN (SELECT user_id FROM health_habits WHERE user_id IS NOT NULL)) AS missing_users
UNION ALL
SELECT 'work_routine' AS table_name,
       (SELECT count(*) FROM work_routine) AS rows,
       (SELECT count(DISTINCT user_id) FROM work_routine) AS distinct_users,
       (SELECT count(DISTINCT user_id) FROM work_routine WHERE user_id IS NOT NULL
          AND user_id NOT IN (SELECT user_id FROM respondents)) AS orphan_users,
       (SELECT count(DISTINCT user_id) FROM respondents
          WHERE user_id NOT IN (SELECT user_id FROM work_routine WHERE user_id IS NOT NULL)) AS missing_users
UNION ALL
SELECT 'digital_wellbeing' AS table_name,
       (SELECT count(*) FROM digital_wellbeing) AS rows,
       (SELECT count(DISTINCT user_id) FROM digital_wellbeing) AS distinct_users,
       (SELECT count(DISTINCT user_id) FROM digital_wellbeing WHERE user_id IS NOT NULL
          AND user_id NOT IN (SELECT user_id FROM respondents)) AS orphan_users,
       (SELECT count(DISTINCT user_id) FROM respondents
          WHERE user_id NOT IN (SELECT user_id FROM digital_wellbeing WHERE user_id IS NOT NULL)) AS missing_users
UNION ALL
SELECT 'social_platform_usage' AS table_name,
       (SELECT count(*) FROM social_platform_usage) AS rows,
       (SELECT count(DISTINCT user_id) FROM social_platform_usage) AS distinct_users,
       (SELECT count(DISTINCT user_id) FROM social_platform_usage WHERE user_id IS NOT NULL
          AND user_id NOT IN (SELECT user_id FROM respondents)) AS orphan_users,
       (SELECT count(DISTINCT user_id) FROM respondents
          WHERE user_id NOT IN (SELECT user_id FROM social_platform_usage WHERE user_id IS NOT NULL)) AS missing_users
