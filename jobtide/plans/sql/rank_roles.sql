SELECT
    role_family,
    count_if(active_status)::BIGINT AS active_advertisements,
    dense_rank() OVER (ORDER BY count_if(active_status) DESC) AS activity_rank
FROM job_ads
GROUP BY 1
ORDER BY 3, 1
