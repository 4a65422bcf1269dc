SELECT event_id, source_event_id, source_job_id, feed_page_id, source_status, source_updated_at,
       ingested_at, payload_hash, payload, contact_data_removed
FROM feed_events
