WITH RECURSIVE legs AS (
    SELECT carrier_code, origin_code, dest_code, count(*) AS flights
    FROM silver_flights
    WHERE cancelled = 0 AND carrier_code IS NOT NULL
    GROUP BY ALL
), airports AS (
    SELECT DISTINCT carrier_code, unnest([origin_code, dest_code]) AS airport_code FROM legs
), hubs AS (
    SELECT carrier_code, origin_code AS hub_code FROM legs GROUP BY carrier_code, origin_code
    QUALIFY row_number() OVER (PARTITION BY carrier_code ORDER BY sum(flights) DESC, origin_code) = 1
), walks(carrier_code, airport_code, steps) AS (
    SELECT carrier_code, hub_code, 0 FROM hubs
    UNION
    SELECT legs.carrier_code, dest_code, steps + 1
    FROM walks JOIN legs ON legs.carrier_code = walks.carrier_code AND origin_code = airport_code
    WHERE steps < (SELECT count(DISTINCT airport_code) FROM airports)
)
SELECT carrier_code, airport_code, hub_code, min(steps) AS min_legs
FROM airports JOIN hubs USING (carrier_code) LEFT JOIN walks USING (carrier_code, airport_code)
GROUP BY ALL
