SELECT
    employer,
    count(*) AS advertisement_count,
    dense_rank() OVER (ORDER BY count(*) DESC) AS employer_rank
FROM job_ads
GROUP BY 1
ORDER BY 3, 1
