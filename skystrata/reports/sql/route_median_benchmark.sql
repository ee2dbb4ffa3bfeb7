SELECT
    origin_code, dest_code, total_flights,
    rounded_mean::DOUBLE AS route_avg_delay,
    middle AS route_median_delay,
    round(benchmark::DECIMAL(28, 10), 2)::DOUBLE AS network_avg_delay,
    median(middle) OVER () AS network_median_delay,
    worse AS worse_by_mean,
    middle > median(middle) OVER () AS worse_by_median
FROM benchmarked_routes
