SELECT
    event_id,
    event.source_job_id,
    ingested_at,
    if(latest_event_id IS NULL, 'deletable', 'blocked') AS verdict
FROM feed_events AS event
LEFT JOIN current_ads AS ad
    ON (event.event_id, event.source_job_id) = (ad.latest_event_id, ad.source_job_id)
WHERE (SELECT epoch_us(max(ingested_at)) FROM feed_events) - epoch_us(ingested_at)
    > 90 * 86400000000
