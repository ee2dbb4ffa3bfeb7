WITH openings AS (
    SELECT * FROM bronze_versions
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY flight ORDER BY recency, event.ingest_ts)
)
SELECT
    month_num, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
    (row_number() OVER history)::INT AS version_no,
    dep_delay_minutes, arr_delay_minutes, cancelled, eh_partition_id, eh_offset,
    eh_enqueued_time AS valid_from,
    lead(eh_enqueued_time) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY flight ORDER BY recency, event.ingest_ts)
