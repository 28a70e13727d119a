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
     first AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY age_group, gender, job_type) >= 5 THEN job_type END AS job_type) FROM r),
     second AS (SELECT *, count(*) OVER (PARTITION BY age_group, gender, job_type) AS n FROM first)
SELECT age_group, gender, job_type, daily_social_media_time, social_platform_preference, number_of_notifications, screen_time_before_sleep,
       weekly_offline_hours, perceived_productivity_score, actual_productivity_score, job_satisfaction_score, stress_level, sleep_hours,
       days_feeling_burnout_per_month, breaks_during_work, work_hours_per_day, work_stress_level, uses_focus_apps, uses_wellbeing_apps
FROM second WHERE n >= 5
