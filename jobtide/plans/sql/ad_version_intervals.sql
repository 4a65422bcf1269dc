WITH usable AS (
    SELECT
        *,
        row_number() OVER history AS arrival,
        first_value(source_updated_at) OVER history AS first_time,
        max(source_updated_at) OVER (
            history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_time
    FROM feed_events
    WHERE regexp_matches(source_status, '[^\pZ\t-\r\x1c-\x1f\x85]')
    WINDOW history AS (PARTITION BY source_job_id ORDER BY event_id)
),
versions AS (
    SELECT *
    FROM usable
    WHERE arrival = 1 OR (first_time IS NOT NULL AND source_updated_at > latest_time)
)
SELECT
    source_job_id,
    row_number() OVER ad AS version_no,
    event_id,
    source_status,
    source_updated_at AS valid_from,
    lead(source_updated_at) OVER ad AS valid_to,
    lead(event_id) OVER ad IS NULL AS is_current
FROM versions
WINDOW ad AS (PARTITION BY source_job_id ORDER BY event_id)
