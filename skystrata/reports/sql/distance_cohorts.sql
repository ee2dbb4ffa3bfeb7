WITH hauls(distance_bucket, from_miles) AS (VALUES
    ('Short-haul (<500 mi)', -2147483648),
    ('Medium-haul (500-1500 mi)', 500),
    ('Long-haul (1500-3000 mi)', 1500),
    ('Ultra-long-haul (3000+ mi)', 3000)
)
SELECT
    distance_bucket,
    count(*) AS total_flights,
    round(avg(flown_delay)::DECIMAL(28, 10), 2)::DOUBLE AS avg_delay_minutes,
    round(avg(on_time_points)::DECIMAL(28, 10), 2)::DOUBLE AS on_time_rate_pct,
    round(avg(cancelled_points)::DECIMAL(28, 10), 2)::DOUBLE AS cancellation_rate_pct
FROM scored_flights ASOF JOIN hauls ON distance_miles >= from_miles
GROUP BY ALL
