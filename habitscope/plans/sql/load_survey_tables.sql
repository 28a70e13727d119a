SELECT 'respondents' AS table_name, count(*) AS rows, CAST([] AS VARCHAR[]) AS missing_optional FROM respondents
UNION ALL
SELECT 'digital_behavior' AS table_name, count(*) AS rows, CAST([] AS VARCHAR[]) AS missing_optional FROM digital_behavior
UNION ALL
SELECT 'productivity' AS table_name, count(*) AS rows, CAST([] AS VARCHAR[]) AS missing_optional FROM productivity
UNION ALL
SELECT 'health_habits' AS table_name, count(*) AS rows, CAST([] AS VARCHAR[]) AS missing_optional FROM health_habits
UNION ALL
SELECT 'work_routine' AS table_name, count(*) AS rows, CAST([] AS VARCHAR[]) AS missing_optional FROM work_routine
UNION ALL
SELECT 'digital_wellbeing' AS table_name, count(*) AS rows, CAST([] AS VARCHAR[]) AS missing_optional FROM digital_wellbeing
UNION ALL
SELECT 'platforms' AS table_name, count(*) AS rows, CAST([] AS VARCHAR[]) AS missing_optional FROM platforms
UNION ALL
SELECT 'social_platform_usage' AS table_name, count(*) AS rows, CAST([] AS VARCHAR[]) AS missing_optional FROM social_platform_usage
