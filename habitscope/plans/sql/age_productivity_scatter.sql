SELECT u.age, p.actual_productivity_score
FROM respondents u JOIN productivity p ON u.user_id = p.user_id
