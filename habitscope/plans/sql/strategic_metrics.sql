SELECT
  (SELECT avg(daily_social_media_time) FROM digital_behavior) AS avg_social_media_time,
  (SELECT avg(perceived_productivity_score) FROM productivity) AS avg_productivity,
  (SELECT avg(stress_level) FROM health_habits) AS avg_stress,
  (SELECT avg(job_satisfaction_score) FROM productivity) AS avg_satisfaction
