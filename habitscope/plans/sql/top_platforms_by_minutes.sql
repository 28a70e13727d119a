WITH t AS (
  SELECT pl.name AS platform, sum(s.estimated_time_spent) AS total_minutes, count(*) AS sessions
  FROM social_platform_usage s JOIN platforms pl ON s.platform_id = pl.platform_id
  GROUP BY pl.name
)
SELECT CAST(row_number() OVER (ORDER BY total_minutes DESC NULLS LAST, platform ASC) AS INTEGER) AS rank,
       platform, total_minutes, sessions
FROM t
ORDER BY rank
LIMIT 10
