WITH remaining AS (
    SELECT * FROM usable_bronze_events
    WHERE event.day_of_month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight ORDER BY recency DESC, event.ingest_ts DESC) = 1
), withdrawn AS (
    SELECT flight, count(*) FILTER (event.day_of_month IS NULL) AS withdrawn_events
    FROM usable_bronze_events
    GROUP BY flight
)
SELECT
    loaded.month_num, loaded.day_of_month, loaded.carrier_code, loaded.flight_num,
    loaded.origin_code, loaded.dest_code, loaded.crs_dep_time,
    remaining.dep_delay_minutes, remaining.cancelled,
    remaining.eh_offset, remaining.eh_partition_id, remaining.eh_enqueued_time,
    withdrawn_events,
    CASE
        WHEN loaded.event.day_of_month IS NOT NULL THEN 'kept'
        WHEN remaining.month_num IS NOT NULL THEN 'reverted'
        ELSE 'removed'
    END AS outcome
FROM newest_in_bronze AS loaded
JOIN withdrawn ON withdrawn.flight IS NOT DISTINCT FROM loaded.flight
LEFT JOIN remaining ON remaining.flight IS NOT DISTINCT FROM loaded.flight
