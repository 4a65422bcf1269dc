WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS ads
    FROM (SELECT job_id, unnest(list_distinct(skills)) AS skill FROM job_ads WHERE active_status)
)
SELECT
    a.skill AS skill_a,
    b.skill AS skill_b,
    count(*) AS pair_count,
    count(*) * (SELECT count(*) FROM job_ads WHERE active_status) / (a.ads * b.ads) AS lift
FROM listed AS a
JOIN listed AS b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.ads, b.ads
