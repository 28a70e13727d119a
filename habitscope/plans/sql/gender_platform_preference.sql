SELECT gender, social_platform_preference, count(*) AS count
FROM respondents JOIN digital_behavior USING (user_id) GROUP BY 1, 2
