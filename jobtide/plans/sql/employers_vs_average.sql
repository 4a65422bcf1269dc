SELECT
    employer,
    ads AS advertisement_count,
    ((20 * all_ads + employers) // (2 * employers)) / 10 AS average_advertisement_count,
    ['Below average', 'Average', 'Above average'][2 + sign(ads * employers - all_ads)]
        AS activity_comparison
FROM (
    SELECT employer, count(*) AS ads, sum(ads) OVER () AS all_ads, count(*) OVER () AS employers
    FROM job_ads
    GROUP BY 1
)
ORDER BY 2 DESC, 1
