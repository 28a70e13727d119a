SELECT user_id, age, gender, job_type, submitted_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC) AS rn FROM respondents)
WHERE rn = 1
