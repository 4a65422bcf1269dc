SELECT
    ifnull(city, 'Unknown') AS city,
    count(*) AS advertisement_count,
    ((2000 * count(*) + max(all_ads)) // (2 * max(all_ads))) / 10 AS advertisement_percentage
FROM (SELECT city, count(*) OVER () AS all_ads FROM job_ads)
GROUP BY ALL
ORDER BY 2 DESC, 1
