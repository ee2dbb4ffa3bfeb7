WITH first_captures AS (
    SELECT * FROM bronze_events
    QUALIFY row_number() OVER (PARTITION BY eh_partition_id, eh_offset ORDER BY ingest_ts) = 1
), in_silver AS (
    SELECT eh_enqueued_time, (
        SELECT min(ended_at) FROM task_runs
        WHERE task_name = 'silver_merge' AND result_state = 'SUCCESS' AND started_at >= ingest_ts
    ) AS silver_time
    FROM first_captures
    WHERE NOT (month_num IS NULL OR origin IS NULL OR dest IS NULL)
), in_gold AS (
    SELECT eh_enqueued_time, ((
        SELECT epoch_us(min(ended_at)) FROM task_runs
        WHERE task_name = 'gold_refresh' AND result_state = 'SUCCESS' AND started_at >= silver_time
    ) - epoch_us(eh_enqueued_time)) / 1e6 AS latency
    FROM in_silver
)
SELECT
    timezone('UTC', eh_enqueued_time)::DATE AS enqueue_date,
    count(*) AS messages,
    count(*) - count(latency) AS pending_messages,
    avg(latency) AS avg_latency_seconds,
    max(latency) AS max_latency_seconds
FROM in_gold
GROUP BY ALL
