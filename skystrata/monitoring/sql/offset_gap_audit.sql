WITH offsets AS (
    SELECT eh_partition_id, eh_offset, min(eh_enqueued_time) AS earliest, max(eh_enqueued_time) AS latest
    FROM (
        SELECT eh_offset, eh_partition_id, eh_enqueued_time FROM bronze_events
        UNION ALL
        SELECT eh_offset, eh_partition_id, eh_enqueued_time FROM hub_messages
    )
    GROUP BY ALL
)
SELECT
    eh_partition_id,
    lag(eh_offset) OVER in_order + 1 AS first_missing,
    eh_offset - 1 AS last_missing,
    eh_offset - first_missing AS missing_messages,
    lag(latest) OVER in_order AS before_time,
    earliest AS after_time
FROM offsets
WINDOW in_order AS (PARTITION BY eh_partition_id ORDER BY eh_offset)
QUALIFY missing_messages > 0
