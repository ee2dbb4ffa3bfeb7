WITH marked AS (
    SELECT
        *,
        CASE WHEN cancelled = 1 THEN coalesce(cancellation_code, '') END AS cause,
        count(day_of_month) FILTER (cancelled = 1)
            OVER (PARTITION BY origin_code, dest_code, month_num, day_of_month) AS that_day
    FROM silver_flights
)
SELECT
    origin_code, dest_code,
    count(*) AS total_flights,
    count(cause) AS cancelled_flights,
    count(*) FILTER (cause = 'A') AS by_carrier,
    count(*) FILTER (cause = 'B') AS by_weather,
    count(*) FILTER (cause = 'C') AS by_nas,
    count(*) FILTER (cause = 'D') AS by_security,
    count(*) FILTER (cause NOT IN ('A', 'B', 'C', 'D')) AS by_unknown,
    max(that_day) AS worst_day_cancellations
FROM marked
GROUP BY ALL
HAVING total_flights >= 20 AND cancelled_flights > 0
