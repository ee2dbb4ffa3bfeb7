WITH judged AS (
    SELECT
        repaired.eh_partition_id, repaired.eh_offset, event.ingest_ts AS ingest_ts,
        row_number() OVER (PARTITION BY repaired.flight ORDER BY repaired.recency DESC, event.ingest_ts DESC) = 1
            AND (silver.eh_offset IS NULL OR silver.recency < repaired.recency) AS won
    FROM usable_repaired_events AS repaired
    LEFT JOIN merged_newest_in_bronze AS silver ON silver.flight IS NOT DISTINCT FROM repaired.flight
)
SELECT
    eh_partition_id, eh_offset, ingest_ts, origin AS origin_code, dest AS dest_code,
    CASE WHEN won THEN 'merged' WHEN NOT won THEN 'superseded' ELSE 'unrepairable' END AS outcome
FROM repaired_events LEFT JOIN judged USING (eh_partition_id, eh_offset, ingest_ts)
