SELECT skill, count(*) AS active_job_count
FROM (SELECT unnest(skills) AS skill FROM job_ads WHERE active_status)
GROUP BY ALL
HAVING active_job_count > 1
ORDER BY 2 DESC, 1 NULLS LAST
