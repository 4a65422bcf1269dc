SELECT *
FROM job_ads
WHERE active_status
ORDER BY publication_date DESC, job_id
