SELECT
    job_id,
    role_family,
    title,
    publication_date,
    row_number() OVER family AS cumulative_advertisements
FROM job_ads
WHERE active_status
WINDOW family AS (PARTITION BY role_family ORDER BY publication_date, job_id)
ORDER BY 2, 5
