SELECT
    (3 - bit_count(grouping(city_name, carrier_code, month_num)))::INT AS detail_level,
    city_name, carrier_code, month_num,
    count(*) AS total_flights,
    avg(flown_delay) AS avg_delay_minutes,
    avg(on_time_points) AS on_time_rate_pct,
    avg(cancelled_points) AS cancellation_rate_pct
FROM scored_flights JOIN gold_dim_airport ON airport_code = origin_code
GROUP BY ROLLUP (city_name, carrier_code, month_num)
HAVING total_flights > 0
