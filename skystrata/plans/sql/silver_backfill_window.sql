WITH candidates AS (
    SELECT *, NULL::TIMESTAMPTZ AS ingest_ts, false AS replayed FROM stored_flights
    UNION ALL
    SELECT * EXCLUDE (event), event.ingest_ts, true FROM usable_bronze_events
    WHERE eh_enqueued_time >= TIMESTAMPTZ '2025-08-25 00:00:00+00'
        AND eh_enqueued_time < TIMESTAMPTZ '2025-08-30 00:00:00+00'
)
SELECT
    month_num, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
    dep_delay_minutes, arr_delay_minutes, cancelled, eh_offset, eh_partition_id, eh_enqueued_time,
    CASE
        WHEN bool_and(replayed) OVER (PARTITION BY flight) THEN 'inserted'
        WHEN replayed THEN 'updated'
        WHEN bool_or(replayed) OVER (PARTITION BY flight) THEN 'kept'
        ELSE 'untouched'
    END AS outcome
FROM candidates
QUALIFY row_number() OVER (PARTITION BY flight ORDER BY recency DESC, replayed, ingest_ts DESC) = 1
