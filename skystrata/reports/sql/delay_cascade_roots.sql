WITH RECURSIVE legs AS (
    SELECT
        *,
        row_number() OVER aircraft_day AS leg_no,
        coalesce(
            late_aircraft_delay_minutes > 0
                AND lag(dest_code) OVER aircraft_day = origin_code
                AND lag(arr_delay_minutes) OVER aircraft_day > 0,
            false
        ) AS inherited
    FROM silver_flights
    WHERE cancelled = 0 AND tail_num <> '' AND day_of_month IS NOT NULL AND crs_dep_time IS NOT NULL
    WINDOW aircraft_day AS (
        PARTITION BY tail_num, month_num, day_of_month
        ORDER BY crs_dep_time, carrier_code NULLS FIRST, flight_num NULLS FIRST, origin_code, dest_code
    )
), cascades AS (
    SELECT
        tail_num, month_num, day_of_month, leg_no,
        flight_num AS root_flight_num, origin_code AS root_origin_code, crs_dep_time AS root_crs_dep_time,
        0 AS cascade_depth, 0::BIGINT AS cascade_minutes
    FROM legs
    WHERE NOT inherited
    UNION ALL
    SELECT
        tail_num, month_num, day_of_month, legs.leg_no, root_flight_num, root_origin_code, root_crs_dep_time,
        cascade_depth + 1, cascade_minutes + late_aircraft_delay_minutes
    FROM cascades JOIN legs USING (tail_num, month_num, day_of_month)
    WHERE legs.leg_no = cascades.leg_no + 1 AND inherited
)
SELECT
    month_num, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
    tail_num, root_flight_num, root_origin_code, root_crs_dep_time, cascade_depth, cascade_minutes
FROM cascades JOIN legs USING (tail_num, month_num, day_of_month, leg_no)
WHERE cascade_depth > 0
