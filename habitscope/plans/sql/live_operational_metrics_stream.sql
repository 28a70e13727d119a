SELECT
  (SELECT count(*) FILTER (WHERE uses_focus_apps = 1) * 100.0 / NULLIF(count(*), 0) FROM digital_wellbeing)
    AS focus_app_usage_rate,
  (SELECT avg(number_of_notifications) FROM digital_behavior) AS avg_notifications,
  (SELECT avg(weekly_offline_hours) FROM digital_behavior) AS avg_weekly_offline,
  (SELECT avg(days_feeling_burnout_per_month) FROM work_routine) AS avg_burnout_days
