WITH routes AS (
    SELECT origin_code, dest_code, count(*) AS total_flights, count(*) FILTER (cancelled = 1) AS cancelled_flights
    FROM silver_flights
    GROUP BY ALL
)
SELECT
    origin_code || '-' || dest_code AS route, *,
    round((100 * cancelled_flights / total_flights)::DECIMAL(28, 10), 2)::DOUBLE AS cancellation_rate_pct
FROM routes
WHERE total_flights >= 20
ORDER BY cancellation_rate_pct DESC, origin_code, dest_code
LIMIT 10
