SELECT title, employer, count(*) AS duplicate_count
FROM job_ads
GROUP BY ALL
HAVING duplicate_count > 1
ORDER BY 3 DESC, 2, 1
