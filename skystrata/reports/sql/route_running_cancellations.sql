WITH chosen AS (
    SELECT *
    FROM (SELECT * FROM top_routes_by_volume ORDER BY flight_count DESC, origin_code, dest_code LIMIT 3)
    JOIN silver_flights USING (origin_code, dest_code)
), totals AS (
    SELECT DISTINCT
        route, origin_code, dest_code, day_of_month,
        count(*) OVER that_day AS daily_flights,
        count(*) FILTER (cancelled = 1) OVER that_day AS daily_cancelled,
        count(*) OVER so_far AS cumulative_flights,
        count(*) FILTER (cancelled = 1) OVER so_far AS cumulative_cancelled
    FROM chosen
    WINDOW
        that_day AS (PARTITION BY origin_code, dest_code, day_of_month),
        so_far AS (PARTITION BY origin_code, dest_code ORDER BY day_of_month NULLS FIRST)
)
SELECT
    *,
    round((100 * cumulative_cancelled / cumulative_flights)::DECIMAL(28, 10), 2)::DOUBLE
        AS rolling_cancellation_rate_pct
FROM totals
