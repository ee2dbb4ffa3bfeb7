WITH pauses AS (
    SELECT
        *,
        epoch_us(eh_enqueued_time)
            - epoch_us(lag(eh_enqueued_time) OVER (PARTITION BY eh_partition_id ORDER BY eh_enqueued_time))
            > 30 * 60 * 1000000::BIGINT AS opens
    FROM hub_messages
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY eh_partition_id ORDER BY eh_enqueued_time) AS session_no
    FROM pauses
)
SELECT
    eh_partition_id,
    min(eh_enqueued_time) AS session_start,
    max(eh_enqueued_time) AS session_end,
    min(eh_offset) AS first_offset,
    max(eh_offset) AS last_offset,
    count(*) AS delivered_rows
FROM numbered
GROUP BY eh_partition_id, session_no
