SELECT
    ad.source_job_id,
    ad.latest_event_id,
    ad.source_status,
    ad.first_seen_at,
    ad.last_seen_at,
    event.source_event_id,
    event.feed_page_id,
    event.source_updated_at AS event_source_updated_at,
    event.ingested_at,
    event.payload_hash
FROM current_ads AS ad
JOIN feed_events AS event
    ON (event.event_id, event.source_job_id) = (ad.latest_event_id, ad.source_job_id)
