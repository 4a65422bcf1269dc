WITH ads AS (
    SELECT
        *,
        list_position(
            ['Data Engineering', 'Applied AI', 'Analytics', 'Computer Vision'], role_family
        ) AS family_no
    FROM job_ads
    WHERE active_status AND family_no IS NOT NULL
),
shares AS (
    SELECT
        skill,
        role_family,
        family_no,
        count(*) FILTER (list_contains(skills, skill)) AS listing,
        listing / count(*) AS share,
        ((2000 * listing + count(*)) // (2 * count(*))) / 10 AS percentage
    FROM (SELECT DISTINCT unnest(skills) AS skill FROM ads)
    JOIN ads ON skill IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    skill,
    max(percentage) FILTER (family_no = 1) AS data_engineering_percentage,
    max(percentage) FILTER (family_no = 2) AS applied_ai_percentage,
    max(percentage) FILTER (family_no = 3) AS analytics_percentage,
    max(percentage) FILTER (family_no = 4) AS computer_vision_percentage,
    first(role_family ORDER BY share DESC, family_no) AS leading_family
FROM shares
GROUP BY ALL
