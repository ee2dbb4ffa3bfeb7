WITH days AS (
    SELECT
        origin_code, dest_code, day_of_month, count(*) AS flights,
        round(avg(dep_delay_minutes)::DECIMAL(28, 10), 2) AS mean
    FROM known_delays
    WHERE day_of_month IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.origin_code || '-' || today.dest_code AS route,
    today.origin_code, today.dest_code, today.day_of_month,
    today.mean::DOUBLE AS avg_delay_today,
    earlier.mean::DOUBLE AS avg_delay_yesterday,
    (today.mean - earlier.mean)::DOUBLE AS delay_change
FROM days AS today
ASOF JOIN days AS earlier
    ON today.origin_code = earlier.origin_code
    AND today.dest_code = earlier.dest_code
    AND today.day_of_month > earlier.day_of_month
ORDER BY delay_change DESC, today.origin_code, today.dest_code, today.day_of_month
LIMIT 15
