WITH days AS (
    SELECT
        make_timestamp(epoch_us(started_at))::DATE AS run_date,
        count(*) AS run_count,
        count_if(run_status = 'succeeded')::BIGINT AS succeeded,
        count_if(run_status = 'failed')::BIGINT AS failed,
        avg(epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS average_seconds,
        max(epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS longest_seconds
    FROM ingest_runs
    GROUP BY ALL
)
SELECT
    *,
    ((2000 * failed + succeeded + failed) // nullif(2 * (succeeded + failed), 0)) / 10
        AS failed_percentage
FROM days
