SELECT
    month_num, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
    CASE WHEN changed THEN sent_year END AS flight_year,
    dep_delay_minutes, cancelled, eh_offset, eh_partition_id, eh_enqueued_time
FROM merged_newest_on_hub
LEFT JOIN (
    SELECT DISTINCT
        eh_partition_id, eh_offset,
        try_cast(regexp_extract(document ->> 'YEAR', '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INT) AS sent_year
    FROM hub_events
) USING (eh_partition_id, eh_offset)
