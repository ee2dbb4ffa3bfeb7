WITH mentions(airport_code, airport_id, city_name, recency) AS (
    SELECT origin_code, origin_airport_id, origin_city_name, recency FROM stored_flights
    UNION ALL
    SELECT dest_code, dest_airport_id, dest_city_name, recency FROM stored_flights
)
SELECT
    airport_code,
    arg_max(airport_id, (recency, airport_id)) FILTER (airport_id IS NOT NULL) AS airport_id,
    arg_max(city_name, (recency, city_name)) FILTER (city_name <> '') AS city_name
FROM mentions
GROUP BY airport_code
