-- The flown flights with a recorded departure delay.
SELECT *, origin_code || '-' || dest_code AS route
FROM silver_flights
WHERE cancelled = 0 AND dep_delay_minutes IS NOT NULL
