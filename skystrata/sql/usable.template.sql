-- The usable events, typed and named as in Silver. The whole untyped row is kept as event.
WITH renamed AS (
    SELECT
        * RENAME (
            op_unique_carrier AS carrier_code, op_carrier_fl_num AS flight_num,
            origin AS origin_code, dest AS dest_code, dep_delay_new AS dep_delay_minutes,
            arr_delay_new AS arr_delay_minutes, distance AS distance_miles,
            carrier_delay AS carrier_delay_minutes, weather_delay AS weather_delay_minutes,
            nas_delay AS nas_delay_minutes, security_delay AS security_delay_minutes,
            late_aircraft_delay AS late_aircraft_delay_minutes
        ),
        event
    FROM $events AS event
), typed AS (
    SELECT
        try_cast(regexp_extract(COLUMNS([
            'month_num', 'day_of_month', 'day_of_week', 'crs_dep_time', 'dep_time',
            'dep_delay_minutes', 'dep_del15', 'crs_arr_time', 'arr_time', 'arr_delay_minutes',
            'cancelled', 'crs_elapsed_time', 'actual_elapsed_time', 'distance_miles',
            'distance_group', 'carrier_delay_minutes', 'weather_delay_minutes', 'nas_delay_minutes',
            'security_delay_minutes', 'late_aircraft_delay_minutes'
        ]), '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INT),
        try_cast(regexp_extract(COLUMNS([
            'flight_num', 'origin_airport_id', 'dest_airport_id'
        ]), '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT),
        carrier_code, tail_num, origin_code, origin_city_name, dest_code, dest_city_name,
        dep_time_blk, arr_time_blk, cancellation_code,
        eh_offset, eh_partition_id, eh_enqueued_time, event
    FROM renamed
)
SELECT
    month_num, day_of_month, day_of_week, carrier_code, tail_num, flight_num, origin_airport_id,
    origin_code, origin_city_name, dest_airport_id, dest_code, dest_city_name, crs_dep_time,
    dep_time, dep_delay_minutes, dep_del15, dep_time_blk, crs_arr_time, arr_time, arr_delay_minutes,
    arr_time_blk, cancelled, cancellation_code, crs_elapsed_time, actual_elapsed_time,
    distance_miles, distance_group, carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes,
    security_delay_minutes, late_aircraft_delay_minutes,
    eh_offset, eh_partition_id, eh_enqueued_time,
    (month_num, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time) AS flight,
    (eh_enqueued_time, eh_partition_id, eh_offset) AS recency,
    event
FROM typed
WHERE month_num IS NOT NULL AND origin_code IS NOT NULL AND dest_code IS NOT NULL
