SELECT * FROM bronze_events ORDER BY ingest_ts DESC, eh_partition_id DESC, eh_offset DESC LIMIT 5
