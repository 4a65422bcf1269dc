SELECT job_id, role_family, title, publication_date, row_number() OVER family AS recency_position
FROM job_ads
WHERE active_status
WINDOW family AS (PARTITION BY role_family ORDER BY publication_date DESC, job_id)
ORDER BY 2, 5
