SELECT
    route, origin_code, dest_code,
    rounded_mean::DOUBLE AS route_avg_delay,
    round(benchmark::DECIMAL(28, 10), 2)::DOUBLE AS network_avg_delay,
    round((rounded_mean - benchmark)::DECIMAL(28, 10), 2)::DOUBLE AS minutes_worse_than_network,
    total_flights
FROM benchmarked_routes
WHERE worse
