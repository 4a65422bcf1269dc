SELECT
    request.*,
    event.source_status,
    event.source_updated_at,
    event.ingested_at,
    CASE
        WHEN event.event_id IS NULL THEN 'event_not_found'
        WHEN regexp_matches(event.source_status, '[^\pZ\t-\r\x1c-\x1f\x85]') IS NOT TRUE
            THEN 'unusable_status'
    END AS reject_reason
FROM state_requests AS request
LEFT JOIN feed_events AS event
    ON (event.event_id, event.source_job_id) = (request.candidate_event_id, request.source_job_id)
