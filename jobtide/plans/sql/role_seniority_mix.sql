WITH levels AS (
    SELECT
        role_family,
        count(*) OVER (PARTITION BY role_family) AS family_ads,
        CASE
            WHEN regexp_matches(lower(title), 'graduate') THEN 'Graduate'
            WHEN regexp_matches(lower(title), 'junior') THEN 'Junior'
            WHEN regexp_matches(lower(title), 'early[- ]career') THEN 'Early Career'
            WHEN regexp_matches(lower(title), 'senior|(^|[^\pL\p{Nd}])lead($|[^\pL\p{Nd}])')
                THEN 'Senior'
            WHEN regexp_matches(lower(title), 'mid-level') THEN 'Mid-Level'
            ELSE 'Unclear'
        END AS experience_level
    FROM job_ads
    WHERE active_status
)
SELECT
    role_family,
    experience_level,
    count(*) AS ad_count,
    ((2000 * count(*) + family_ads) // (2 * family_ads)) / 10 AS family_percentage
FROM levels
GROUP BY role_family, experience_level, family_ads
