WITH fates AS (
    SELECT
        bronze.eh_enqueued_time,
        CASE
            WHEN row_number() OVER (PARTITION BY bronze.flight ORDER BY bronze.recency DESC) > 1
                THEN 'superseded'
            WHEN silver.eh_offset IS NULL THEN 'missing'
            WHEN silver.recency < bronze.recency THEN 'stale'
            ELSE 'current'
        END AS fate
    FROM usable_bronze_events AS bronze
    LEFT JOIN stored_flights AS silver ON silver.flight IS NOT DISTINCT FROM bronze.flight
    UNION ALL
    SELECT eh_enqueued_time, if(month_num IS NULL OR origin IS NULL OR dest IS NULL, 'quarantined', 'valid')
    FROM bronze_events
)
SELECT
    timezone('UTC', eh_enqueued_time)::DATE AS enqueue_date,
    count(*) FILTER (fate IN ('valid', 'quarantined')) AS raw_rows,
    count(*) FILTER (fate = 'valid') AS valid_rows,
    count(*) FILTER (fate = 'quarantined') AS quarantined_rows,
    valid_rows - count(*) FILTER (fate NOT IN ('valid', 'quarantined')) AS unusable_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'current') AS current_in_silver,
    count(*) FILTER (fate = 'stale') AS stale_in_silver,
    count(*) FILTER (fate = 'missing') AS missing_in_silver
FROM fates
GROUP BY enqueue_date
