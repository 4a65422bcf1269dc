SELECT *
FROM job_ads
WHERE regexp_matches(lower(title), 'junior|graduate|early-career')
ORDER BY publication_date DESC, job_id
