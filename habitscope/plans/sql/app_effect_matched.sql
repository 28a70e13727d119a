WITH profile AS (WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS rn
                          FROM respondents) WHERE rn = 1),
     d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS rn
                          FROM digital_behavior) WHERE rn = 1),
     p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS rn
                          FROM productivity) WHERE rn = 1),
     h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS rn
                          FROM health_habits) WHERE rn = 1),
     w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS rn
                          FROM work_routine) WHERE rn = 1),
     g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS rn
                          FROM digital_wellbeing) WHERE rn = 1),
     ids AS (SELECT user_id FROM respondents UNION SELECT user_id FROM digital_behavior
             UNION SELECT user_id FROM productivity UNION SELECT user_id FROM health_habits
             UNION SELECT user_id FROM work_routine UNION SELECT user_id FROM digital_wellbeing)
SELECT ids.user_id, r.user_id IS NOT NULL AS has_profile, r.age, r.gender, r.job_type,
       d.daily_social_media_time, d.social_platform_preference, d.number_of_notifications,
       d.screen_time_before_sleep, d.weekly_offline_hours,
       p.perceived_productivity_score, p.actual_productivity_score, p.job_satisfaction_score,
       h.stress_level, h.sleep_hours,
       w.days_feeling_burnout_per_month, w.breaks_during_work, w.work_hours_per_day, w.stress_level AS work_stress_level,
       g.uses_focus_apps, g.uses_wellbeing_apps
FROM ids
LEFT JOIN r ON ids.user_id = r.user_id
LEFT JOIN d ON ids.user_id = d.user_id
LEFT JOIN p ON ids.user_id = p.user_id
LEFT JOIN h ON ids.user_id = h.user_id
LEFT JOIN w ON ids.user_id = w.user_id
LEFT JOIN g ON ids.user_id = g.user_id),
     r AS (SELECT * EXCLUDE (age, gender, job_type), CASE WHEN age < 25 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34' WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54' ELSE '55+' END AS age_group,
                  lower(regexp_replace(gender, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g')) AS gender,
                  lower(regexp_replace(job_type, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+$', '', 'g')) AS job_type
           FROM profile WHERE has_profile),
     answers AS (SELECT age_group, gender, job_type, 'uses_focus_apps' AS app, 'actual_productivity_score' AS outcome, uses_focus_apps AS u, (CASE WHEN NOT isnan(actual_productivity_score::DOUBLE) AND actual_productivity_score BETWEEN 0 AND 10 THEN actual_productivity_score END)::DOUBLE AS y FROM r
           UNION ALL SELECT age_group, gender, job_type, 'uses_focus_apps' AS app, 'stress_level' AS outcome, uses_focus_apps AS u, (CASE WHEN NOT isnan(stress_level::DOUBLE) AND stress_level BETWEEN 1 AND 10 THEN stress_level END)::DOUBLE AS y FROM r
           UNION ALL SELECT age_group, gender, job_type, 'uses_focus_apps' AS app, 'sleep_hours' AS outcome, uses_focus_apps AS u, (CASE WHEN NOT isnan(sleep_hours::DOUBLE) AND sleep_hours BETWEEN 0 AND 24 THEN sleep_hours END)::DOUBLE AS y FROM r
           UNION ALL SELECT age_group, gender, job_type, 'uses_focus_apps' AS app, 'days_feeling_burnout_per_month' AS outcome, uses_focus_apps AS u, (CASE WHEN NOT isnan(days_feeling_burnout_per_month::DOUBLE) AND days_feeling_burnout_per_month BETWEEN 0 AND 31 THEN days_feeling_burnout_per_month END)::DOUBLE AS y FROM r
           UNION ALL SELECT age_group, gender, job_type, 'uses_wellbeing_apps' AS app, 'actual_productivity_score' AS outcome, uses_wellbeing_apps AS u, (CASE WHEN NOT isnan(actual_productivity_score::DOUBLE) AND actual_productivity_score BETWEEN 0 AND 10 THEN actual_productivity_score END)::DOUBLE AS y FROM r
           UNION ALL SELECT age_group, gender, job_type, 'uses_wellbeing_apps' AS app, 'stress_level' AS outcome, uses_wellbeing_apps AS u, (CASE WHEN NOT isnan(stress_level::DOUBLE) AND stress_level BETWEEN 1 AND 10 THEN stress_level END)::DOUBLE AS y FROM r
           UNION ALL SELECT age_group, gender, job_type, 'uses_wellbeing_apps' AS app, 'sleep_hours' AS outcome, uses_wellbeing_apps AS u, (CASE WHEN NOT isnan(sleep_hours::DOUBLE) AND sleep_hours BETWEEN 0 AND 24 THEN sleep_hours END)::DOUBLE AS y FROM r
           UNION ALL SELECT age_group, gender, job_type, 'uses_wellbeing_apps' AS app, 'days_feeling_burnout_per_month' AS outcome, uses_wellbeing_apps AS u, (CASE WHEN NOT isnan(days_feeling_burnout_per_month::DOUBLE) AND days_feeling_burnout_per_month BETWEEN 0 AND 31 THEN days_feeling_burnout_per_month END)::DOUBLE AS y FROM r),
     long AS (SELECT * FROM answers WHERE u IN (0, 1) AND y IS NOT NULL),
     g AS (SELECT app, outcome, count(*) FILTER (WHERE u = 1) AS n1, count(*) FILTER (WHERE u = 0) AS n0,
                  avg(y) FILTER (WHERE u = 1) AS m1, avg(y) FILTER (WHERE u = 0) AS m0,
                  var_samp(y) FILTER (WHERE u = 1) AS v1, var_samp(y) FILTER (WHERE u = 0) AS v0
           FROM long GROUP BY app, outcome, age_group, gender, job_type HAVING n1 >= 2 AND n0 >= 2),
     matched AS (SELECT app, outcome, sum(n1) AS users, sum(n0) AS non_users, sum(n1 * (m1 - m0)) / sum(n1) AS matched_difference,
                        sqrt(sum(n1 * n1 * (v1 / n1 + v0 / n0))) / sum(n1) AS std_error FROM g GROUP BY 1, 2),
     plain AS (SELECT app, outcome, avg(y) FILTER (WHERE u = 1) - avg(y) FILTER (WHERE u = 0) AS raw_difference FROM long GROUP BY 1, 2)
SELECT app, outcome, raw_difference, coalesce(users, 0)::BIGINT AS users, coalesce(non_users, 0)::BIGINT AS non_users, matched_difference, std_error
FROM (SELECT DISTINCT app, outcome FROM answers) LEFT JOIN plain USING (app, outcome) LEFT JOIN matched USING (app, outcome)
