SELECT u.job_type, count(p.actual_productivity_score) AS count,
       min(p.actual_productivity_score) AS min, max(p.actual_productivity_score) AS max,
       avg(p.actual_productivity_score) AS mean,
       quantile_cont(p.actual_productivity_score, 0.5) AS median,
       stddev_pop(p.actual_productivity_score) AS std_dev
FROM respondents u JOIN productivity p ON u.user_id = p.user_id
WHERE p.actual_productivity_score IS NOT NULL AND NOT isnan(p.actual_productivity_score)
GROUP BY u.job_type
