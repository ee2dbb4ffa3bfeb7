-- The usable Bronze rows, with their 32 typed fields also as the one value content.
SELECT
    *,
    row(*COLUMNS(* EXCLUDE (eh_offset, eh_partition_id, eh_enqueued_time, flight, recency, event))) AS content
FROM usable_bronze_events
