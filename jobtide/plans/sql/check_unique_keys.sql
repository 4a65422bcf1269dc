WITH keys (table_name, key_name, key_value) AS (
    SELECT 'feed_events', 'event_id', event_id::VARCHAR FROM feed_events
    UNION ALL SELECT 'feed_events', 'source_event_id', source_event_id FROM feed_events
    UNION ALL SELECT 'current_ads', 'source_job_id', source_job_id FROM current_ads
    UNION ALL SELECT 'feed_progress', 'feed_name', feed_name FROM feed_progress
    UNION ALL SELECT 'job_ads', 'job_id', job_id::VARCHAR FROM job_ads
    UNION ALL SELECT 'deliveries', 'arrival_seq', arrival_seq::VARCHAR FROM deliveries
    UNION ALL SELECT 'deliveries', 'source_event_id', source_event_id FROM deliveries
    UNION ALL SELECT 'feed_pages', 'page_seq', page_seq::VARCHAR FROM feed_pages
)
SELECT *, count(*) AS row_count
FROM keys
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
