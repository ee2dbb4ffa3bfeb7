SELECT
    month_num, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
    fact.day_of_week, dep_delay_minutes, cancelled, distance_miles,
    carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes,
    late_aircraft_delay_minutes,
    origins.city_name AS origin_city, destinations.city_name AS dest_city, day_name
FROM silver_flights AS fact
LEFT JOIN gold_dim_airport AS origins ON origins.airport_code = origin_code
LEFT JOIN gold_dim_airport AS destinations ON destinations.airport_code = dest_code
LEFT JOIN gold_dim_date USING (month_num, day_of_month)
