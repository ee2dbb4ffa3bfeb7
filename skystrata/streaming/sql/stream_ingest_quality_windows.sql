SELECT
    eh_partition_id,
    time_bucket(INTERVAL 1 HOUR, eh_enqueued_time, 'UTC') AS window_start,
    count(*) AS raw_rows,
    count(*) FILTER (NOT readable) AS unreadable_rows,
    count(*) FILTER (month_num IS NULL OR origin IS NULL OR dest IS NULL) AS quarantined_rows,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM hub_events
GROUP BY ALL
