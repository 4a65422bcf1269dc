WITH ads AS (
    SELECT skills, date_trunc('month', publication_date)::DATE AS month_start FROM job_ads
),
months AS (SELECT month_start, count(*) AS month_ads FROM ads GROUP BY ALL),
demand AS (
    SELECT skill, month_start, count(*) AS ad_count
    FROM (SELECT unnest(list_distinct(skills)) AS skill, month_start FROM ads)
    GROUP BY ALL
)
SELECT
    demand.*,
    ((2000 * demand.ad_count + month_ads) // (2 * month_ads)) / 10 AS share_percentage,
    CASE WHEN demand.month_start > (SELECT min(month_start) FROM months)
        THEN demand.ad_count - ifnull(earlier.ad_count, 0)
    END AS count_change
FROM demand
JOIN months USING (month_start)
LEFT JOIN demand AS earlier
    ON earlier.skill = demand.skill AND earlier.month_start = demand.month_start - INTERVAL 1 MONTH
