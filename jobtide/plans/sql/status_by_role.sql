SELECT
    role_family,
    count(*) AS total_advertisements,
    count_if(active_status)::BIGINT AS active_advertisements,
    count_if(NOT active_status)::BIGINT AS inactive_advertisements
FROM job_ads
GROUP BY ALL
ORDER BY 1
