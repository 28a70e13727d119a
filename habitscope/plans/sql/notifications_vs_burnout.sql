SELECT d.number_of_notifications, w.days_feeling_burnout_per_month
FROM digital_behavior d JOIN work_routine w ON d.user_id = w.user_id
