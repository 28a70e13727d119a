SELECT platform, round(u, 1) AS avg_usage, round(pr, 1) AS avg_productivity, round(st, 1) AS avg_stress
FROM (
  SELECT d.social_platform_preference AS platform,
         avg(d.daily_social_media_time) AS u,
         avg(p.perceived_productivity_score) AS pr,
         avg(h.stress_level) AS st
  FROM digital_behavior d
  JOIN respondents u ON d.user_id = u.user_id
  JOIN productivity p ON d.user_id = p.user_id
  JOIN health_habits h ON d.user_id = h.user_id
  GROUP BY d.social_platform_preference
)
ORDER BY pr DESC NULLS LAST, platform ASC NULLS FIRST
