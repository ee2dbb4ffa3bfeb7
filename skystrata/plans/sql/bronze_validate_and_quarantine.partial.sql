SELECT
    eh_offset, eh_partition_id, eh_enqueued_time, ingest_ts, row_num, month_num, origin, dest,
    CASE WHEN month_num IS NULL OR origin IS NULL OR dest IS NULL THEN 'quarantine' ELSE 'valid' END AS routed_to,
    CASE WHEN routed_to = 'quarantine' THEN 'Failed bronze validation: null MONTH, ORIGIN, or DEST' END
        AS quarantine_reason
FROM bronze_events
