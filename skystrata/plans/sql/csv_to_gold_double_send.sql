SELECT
    month_num, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
    day_of_week, dep_delay_minutes, cancelled, distance_miles,
    carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes,
    late_aircraft_delay_minutes,
    2 * count(*) OVER (PARTITION BY flight) AS event_count
FROM usable_csv_events
QUALIFY row_number() OVER (PARTITION BY flight ORDER BY recency DESC) = 1
