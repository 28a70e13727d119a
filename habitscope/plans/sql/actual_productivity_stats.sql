SELECT count(v) AS count, min(v) AS min, max(v) AS max, avg(v) AS mean,
       quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_dev
FROM (SELECT actual_productivity_score AS v FROM productivity
      WHERE actual_productivity_score IS NOT NULL AND NOT isnan(actual_productivity_score))
HAVING count(v) > 0
