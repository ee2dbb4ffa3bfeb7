-- The distinct quarantined rows, with null airport codes filled from their airport ids.
WITH mentions(id, code) AS (
    SELECT origin_airport_id, origin_code FROM silver_flights
    UNION ALL
    SELECT dest_airport_id, dest_code FROM silver_flights
), codes AS (
    SELECT id, code FROM mentions WHERE code <> '' GROUP BY id, code
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, code) = 1
)
SELECT DISTINCT bronze.* REPLACE (
    coalesce(origin, origins.code) AS origin, coalesce(dest, destinations.code) AS dest
)
FROM bronze_events AS bronze
LEFT JOIN codes AS origins ON origins.id
    = try_cast(regexp_extract(origin_airport_id, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT)
LEFT JOIN codes AS destinations ON destinations.id
    = try_cast(regexp_extract(dest_airport_id, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT)
WHERE month_num IS NULL OR origin IS NULL OR dest IS NULL
