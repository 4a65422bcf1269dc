SELECT
    job_id,
    role_family,
    title,
    publication_date,
    lag(publication_date) OVER family AS previous_publication_date,
    date_diff('day', previous_publication_date, publication_date)::INTEGER AS days_since_previous
FROM job_ads
WHERE active_status
WINDOW family AS (PARTITION BY role_family ORDER BY publication_date, job_id)
ORDER BY 2, 4, 1
