-- Silver with per-flight values whose plain means are the delay, on-time rate and cancellation rate.
SELECT
    *,
    CASE WHEN cancelled = 0 THEN dep_delay_minutes END AS flown_delay,
    CASE WHEN cancelled = 0 THEN if(dep_delay_minutes < 15, 100, 0) END AS on_time_points,
    if(cancelled = 1, 100, 0) AS cancelled_points
FROM silver_flights
