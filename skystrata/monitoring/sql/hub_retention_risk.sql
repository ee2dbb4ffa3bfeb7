WITH waits AS (
    SELECT eh_enqueued_time, (epoch_us(ingest_ts) - epoch_us(eh_enqueued_time)) / 1e6 AS wait
    FROM bronze_events
    QUALIFY row_number() OVER (PARTITION BY eh_partition_id, eh_offset ORDER BY ingest_ts) = 1
)
SELECT
    timezone('UTC', eh_enqueued_time)::DATE AS enqueue_date,
    count(*) AS messages,
    max(wait) AS longest_wait_seconds,
    count(*) FILTER (wait > 12 * 3600 AND wait <= 24 * 3600) AS at_risk_messages,
    count(*) FILTER (wait > 24 * 3600) AS expired_messages
FROM waits
GROUP BY ALL
