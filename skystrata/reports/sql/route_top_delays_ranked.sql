SELECT
    month_num, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
    dep_delay_minutes,
    (rank() OVER (PARTITION BY origin_code, dest_code ORDER BY dep_delay_minutes DESC))::INT AS delay_rank,
    (row_number() OVER (
        PARTITION BY origin_code, dest_code
        ORDER BY dep_delay_minutes DESC, month_num, day_of_month NULLS FIRST, carrier_code NULLS FIRST,
            flight_num NULLS FIRST, crs_dep_time NULLS FIRST
    ))::INT AS delay_position
FROM known_delays
QUALIFY delay_rank <= 3
