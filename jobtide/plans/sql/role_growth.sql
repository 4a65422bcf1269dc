WITH periods AS (
    SELECT
        role_family,
        count_if(age < 90)::BIGINT AS recent_count,
        count_if(age BETWEEN 90 AND 179)::BIGINT AS earlier_count,
        recent_count - earlier_count AS change
    FROM (SELECT role_family, max(publication_date) OVER () - publication_date AS age FROM job_ads)
    GROUP BY 1
)
SELECT
    * EXCLUDE (change),
    sign(change) * ((2000 * abs(change) + earlier_count) // nullif(2 * earlier_count, 0)) / 10
        AS growth_percentage,
    ['shrinking', 'flat', 'growing'][2 + sign(change)] AS trend
FROM periods
