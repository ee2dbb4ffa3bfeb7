SELECT
    month_num, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
    day_of_week, dep_delay_minutes, cancelled, distance_miles,
    carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes,
    late_aircraft_delay_minutes
FROM silver_flights
