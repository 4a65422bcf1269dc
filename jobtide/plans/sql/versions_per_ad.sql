SELECT
    source_job_id,
    count(*) AS event_count,
    (source_job_id IN (SELECT source_job_id FROM current_ads))::BIGINT AS current_count
FROM feed_events
GROUP BY 1
