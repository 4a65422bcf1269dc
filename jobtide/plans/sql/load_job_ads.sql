SELECT * FROM job_ads
