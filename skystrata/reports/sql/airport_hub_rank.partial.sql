SELECT airport_code, count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals
FROM (
    SELECT unnest([origin_code, dest_code]) AS airport_code, unnest([true, false]) AS departs
    FROM silver_flights
    WHERE cancelled = 0
)
GROUP BY ALL
