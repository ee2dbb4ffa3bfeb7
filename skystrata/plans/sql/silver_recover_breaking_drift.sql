WITH remapped AS (
    SELECT
        *,
        coalesce(event.dep_delay_new, event.document ->> 'DEP_DELAY_MINUTES') AS delay_text,
        try_cast(regexp_extract(delay_text, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INT) AS new_delay,
        CASE event.cancelled WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE cancelled END AS new_cancelled
    FROM newest_on_hub
)
SELECT
    month_num, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
    new_delay AS dep_delay_minutes, new_cancelled AS cancelled, eh_offset, eh_partition_id, eh_enqueued_time,
    new_delay IS DISTINCT FROM remapped.dep_delay_minutes
        OR new_cancelled IS DISTINCT FROM remapped.cancelled AS repaired
FROM remapped
