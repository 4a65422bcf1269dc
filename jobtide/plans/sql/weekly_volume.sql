SELECT
    publication_date - (isodow(publication_date) - 1)::INTEGER AS week_start,
    count(*) AS active_advertisement_count
FROM job_ads
WHERE active_status
GROUP BY ALL
ORDER BY 1
