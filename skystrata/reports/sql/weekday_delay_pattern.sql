SELECT
    day_of_week,
    CASE WHEN day_of_week BETWEEN 1 AND 7
        THEN ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][day_of_week]
        ELSE 'Unknown'
    END AS day_name,
    round(avg(dep_delay_minutes)::DECIMAL(28, 10), 2)::DOUBLE AS avg_dep_delay_minutes,
    count(*) AS flight_count
FROM silver_flights
WHERE cancelled = 0
GROUP BY ALL
