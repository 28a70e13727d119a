WITH m AS (
  SELECT date_trunc('month', submitted_at)::DATE AS month, unnest([
           {'metric': 'avg_social_media_time', 'value': avg(daily_social_media_time)},
           {'metric': 'avg_notifications', 'value': avg(number_of_notifications)},
           {'metric': 'avg_weekly_offline', 'value': avg(weekly_offline_hours)}]) AS f, count(*) AS rows
  FROM digital_behavior GROUP BY 1
  UNION ALL
  SELECT date_trunc('month', submitted_at)::DATE, unnest([
           {'metric': 'avg_productivity', 'value': avg(perceived_productivity_score)},
           {'metric': 'avg_satisfaction', 'value': avg(job_satisfaction_score)}]), count(*)
  FROM productivity GROUP BY 1
  UNION ALL
  SELECT date_trunc('month', submitted_at)::DATE, {'metric': 'avg_stress', 'value': avg(stress_level)}, count(*)
  FROM health_habits GROUP BY 1
  UNION ALL
  SELECT date_trunc('month', submitted_at)::DATE,
         {'metric': 'focus_app_usage_rate', 'value': count(*) FILTER (WHERE uses_focus_apps = 1) * 100.0 / count(*)}, count(*)
  FROM digital_wellbeing GROUP BY 1
  UNION ALL
  SELECT date_trunc('month', submitted_at)::DATE,
         {'metric': 'avg_burnout_days', 'value': avg(days_feeling_burnout_per_month)}, count(*)
  FROM work_routine GROUP BY 1)
SELECT a.month, a.f.metric AS metric, a.rows, a.f.value AS value, a.f.value - b.f.value AS change
FROM m a LEFT JOIN m b ON a.f.metric = b.f.metric AND b.month = a.month - INTERVAL 1 MONTH
