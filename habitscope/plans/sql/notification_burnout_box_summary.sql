WITH r AS (
  SELECT CASE WHEN d.number_of_notifications <= 50 THEN 'Low (0-50)'
              WHEN d.number_of_notifications <= 100 THEN 'Medium (51-100)'
              ELSE 'High (101+)' END AS band,
         CAST(w.days_feeling_burnout_per_month AS DOUBLE) AS v
  FROM digital_behavior d JOIN work_routine w ON d.user_id = w.user_id
  WHERE d.number_of_notifications IS NOT NULL AND w.days_feeling_burnout_per_month IS NOT NULL
),
s AS (
  SELECT band, count(*) AS count, avg(v) AS mean,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM r GROUP BY band
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s)
SELECT f.band, f.count, f.mean, f.q1, f.median, f.q3,
       min(CASE WHEN r.v BETWEEN f.lo AND f.hi THEN r.v END) AS lower_whisker,
       max(CASE WHEN r.v BETWEEN f.lo AND f.hi THEN r.v END) AS upper_whisker,
       count(*) FILTER (WHERE r.v < f.lo OR r.v > f.hi) AS outlier_count
FROM f JOIN r ON f.band = r.band
GROUP BY f.band, f.count, f.mean, f.q1, f.median, f.q3
