WITH j AS (
  SELECT dw.uses_wellbeing_apps AS flag, p.productivity_score, w.stress_level, p.focus_score
  FROM respondents u
  JOIN digital_wellbeing dw ON u.user_id = dw.user_id
  JOIN productivity p ON u.user_id = p.user_id
  JOIN work_routine w ON u.user_id = w.user_id
),
g AS (
  SELECT flag, avg(productivity_score) AS productivity, avg(stress_level) AS stress, avg(focus_score) AS focus
  FROM j GROUP BY flag
),
app AS (SELECT * FROM g WHERE flag IS NOT NULL AND flag <> 0 ORDER BY flag DESC LIMIT 1),
non AS (
  SELECT * FROM g WHERE flag = 0
  UNION ALL
  SELECT * FROM g WHERE flag IS NULL AND NOT EXISTS (SELECT 1 FROM g WHERE flag = 0)
)
SELECT 'app_users' AS cohort,
       CASE WHEN (SELECT count(*) FROM app) = 0 THEN 0.0 ELSE (SELECT productivity FROM app) END AS productivity,
       CASE WHEN (SELECT count(*) FROM app) = 0 THEN 0.0 ELSE (SELECT stress FROM app) END AS stress,
       CASE WHEN (SELECT count(*) FROM app) = 0 THEN 0.0 ELSE (SELECT focus FROM app) END AS focus
UNION ALL
SELECT 'non_users',
       CASE WHEN (SELECT count(*) FROM non) = 0 THEN 0.0 ELSE (SELECT productivity FROM non) END,
       CASE WHEN (SELECT count(*) FROM non) = 0 THEN 0.0 ELSE (SELECT stress FROM non) END,
       CASE WHEN (SELECT count(*) FROM non) = 0 THEN 0.0 ELSE (SELECT focus FROM non) END
