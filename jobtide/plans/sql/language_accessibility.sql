SELECT *, ((2000 * english_count + ad_count) // (2 * ad_count)) / 10 AS english_percentage
FROM (
    SELECT
        role_family,
        ifnull(city, 'Unknown') AS city,
        count(*) AS ad_count,
        count_if(contains(working_language, 'English'))::BIGINT AS english_count
    FROM job_ads
    WHERE active_status
    GROUP BY ALL
)
