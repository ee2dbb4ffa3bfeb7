SELECT
    origin_code, dest_code, total_flights,
    rounded_mean::DOUBLE AS route_avg_delay,
    round(weighted::DECIMAL(28, 10), 2)::DOUBLE AS weighted_network_avg_delay,
    round((mean - weighted)::DECIMAL(28, 10), 2)::DOUBLE AS minutes_worse_than_network
FROM (SELECT *, (SELECT avg(dep_delay_minutes) FROM known_delays) AS weighted FROM benchmarked_routes)
WHERE mean > weighted
