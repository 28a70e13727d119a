SELECT lower(regexp_replace(social_platform_preference, '^\s+|\s+$', '', 'g')) AS platform_key,
       count(*) AS rows,
       count(DISTINCT coalesce(social_platform_preference, chr(0))) AS variants
FROM digital_behavior
GROUP BY 1
