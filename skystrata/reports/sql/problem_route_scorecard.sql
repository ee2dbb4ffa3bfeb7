WITH routes AS (
    SELECT
        origin_code, dest_code,
        count(*) AS total_flights,
        round(avg(cancelled_points)::DECIMAL(28, 10), 2)::DOUBLE AS cancellation_rate_pct
    FROM scored_flights
    GROUP BY ALL
)
SELECT
    routes.*,
    rounded_mean::DOUBLE AS route_avg_delay,
    flight_count IS NOT NULL AS high_volume,
    cancelled_flights IS NOT NULL AS high_cancellation,
    coalesce(worse, false) AS worse_delay,
    high_volume::INT + high_cancellation::INT + worse_delay::INT AS flag_count
FROM routes
LEFT JOIN top_routes_by_volume USING (origin_code, dest_code)
LEFT JOIN route_cancellation_rates USING (origin_code, dest_code)
LEFT JOIN benchmarked_routes USING (origin_code, dest_code)
WHERE flag_count > 0
