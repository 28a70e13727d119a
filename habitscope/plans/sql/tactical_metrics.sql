WITH ages AS (
  SELECT u.age AS k, avg(p.actual_productivity_score) AS m
  FROM respondents u JOIN productivity p ON u.user_id = p.user_id GROUP BY u.age
),
jobs AS (
  SELECT u.job_type AS k, avg(p.actual_productivity_score) AS m
  FROM respondents u JOIN productivity p ON u.user_id = p.user_id GROUP BY u.job_type
),
dp AS (
  SELECT d.daily_social_media_time AS s, p.actual_productivity_score AS a
  FROM digital_behavior d JOIN productivity p ON d.user_id = p.user_id
)
SELECT
  (SELECT avg(breaks_during_work) FROM work_routine) AS avg_breaks,
  (SELECT k FROM ages WHERE m IS NOT NULL ORDER BY m DESC, k ASC NULLS FIRST LIMIT 1) AS most_productive_age,
  (SELECT k FROM jobs WHERE m IS NOT NULL ORDER BY m DESC, k ASC NULLS FIRST LIMIT 1) AS most_productive_job,
  (SELECT (avg(a) FILTER (WHERE s > 3) - avg(a) FILTER (WHERE s < 1)) / NULLIF(avg(a), 0) * 100 FROM dp)
    AS productivity_impact
