SELECT *
FROM job_ads
WHERE active_status AND contains(working_language, 'English')
ORDER BY publication_date DESC, job_id
