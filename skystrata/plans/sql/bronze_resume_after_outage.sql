SELECT eh_offset, eh_partition_id, eh_enqueued_time, month_num, origin, dest, row_num, false AS appended
FROM bronze_events
UNION ALL
SELECT eh_offset, eh_partition_id, eh_enqueued_time, month_num, origin, dest, row_num, true
FROM hub_events
LEFT JOIN (
    SELECT eh_partition_id, max(eh_offset) AS resume_at FROM bronze_events GROUP BY ALL
) USING (eh_partition_id)
WHERE resume_at IS NULL OR eh_offset > resume_at
