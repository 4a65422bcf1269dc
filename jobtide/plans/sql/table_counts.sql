SELECT
    (SELECT count(*) FROM feed_events) AS event_count,
    (SELECT count(*) FROM current_ads) AS current_count,
    (SELECT count(*) FROM feed_progress) AS progress_count
