WITH g AS (
  SELECT dw.uses_focus_apps AS flag, avg(p.perceived_productivity_score) AS v
  FROM digital_wellbeing dw JOIN productivity p ON dw.user_id = p.user_id
  GROUP BY dw.uses_focus_apps
)
SELECT cohort, value FROM (
  SELECT 0 AS pos, 'Uses Focus Apps' AS cohort, coalesce((SELECT max(v) FROM g WHERE flag = 1), 0.0) AS value
  UNION ALL
  SELECT 1, 'No Focus Apps', coalesce((SELECT max(v) FROM g WHERE flag = 0), 0.0)
) ORDER BY pos
