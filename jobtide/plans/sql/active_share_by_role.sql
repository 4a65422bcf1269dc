SELECT
    role_family,
    count(*) AS total_advertisements,
    count_if(active_status)::BIGINT AS active_advertisements,
    ((2000 * count_if(active_status) + count(*)) // (2 * count(*))) / 10 AS active_percentage
FROM job_ads
GROUP BY ALL
ORDER BY 1
