SELECT origin_code || '-' || dest_code AS route, origin_code, dest_code, count(*) AS flight_count
FROM silver_flights
GROUP BY ALL
ORDER BY flight_count DESC, origin_code, dest_code
LIMIT 10
