SELECT
    carrier_code,
    round(avg(dep_delay_minutes)::DECIMAL(28, 10), 2)::DOUBLE AS avg_delay_minutes,
    count(*) AS total_flights
FROM silver_flights
WHERE cancelled = 0
GROUP BY ALL
ORDER BY avg_delay_minutes DESC NULLS LAST, carrier_code NULLS FIRST
LIMIT 5
