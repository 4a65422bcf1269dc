SELECT
    event_id,
    source_job_id,
    row_number() OVER history AS history_position,
    source_event_id,
    source_status,
    source_updated_at,
    ingested_at,
    payload_hash != lag(payload_hash) OVER history AS content_changed,
    ifnull(source_updated_at < max(source_updated_at) OVER history, false) AS arrived_late
FROM feed_events
WINDOW history AS (PARTITION BY source_job_id ORDER BY event_id)
