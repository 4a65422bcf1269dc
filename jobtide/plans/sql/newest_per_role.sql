SELECT DISTINCT ON (role_family)
    role_family, job_id, title, employer, publication_date, 1::BIGINT AS recency_position
FROM job_ads
WHERE active_status
ORDER BY role_family, publication_date DESC, job_id
