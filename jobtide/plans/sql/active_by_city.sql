SELECT ifnull(city, 'Unknown') AS city, count(*) AS active_job_count
FROM job_ads
WHERE active_status
GROUP BY ALL
ORDER BY 2 DESC, 1
