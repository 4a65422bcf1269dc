SELECT
    role_family,
    count(*) AS advertisement_count,
    count(DISTINCT employer) AS distinct_employers,
    count(DISTINCT city) AS distinct_cities
FROM job_ads
WHERE active_status AND role_family IN ('Data Engineering', 'Applied AI')
GROUP BY ALL
ORDER BY 1
