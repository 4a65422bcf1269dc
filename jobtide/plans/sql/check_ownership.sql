SELECT source_job_id, latest_event_id FROM current_ads
EXCEPT
SELECT source_job_id, event_id FROM feed_events
