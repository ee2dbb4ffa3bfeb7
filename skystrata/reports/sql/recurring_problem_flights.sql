WITH numbered AS (
    SELECT
        carrier_code, flight_num, origin_code, dest_code, dep_delay_minutes,
        dep_delay_minutes >= 15 AS late,
        row_number() OVER (
            PARTITION BY carrier_code, flight_num, origin_code, dest_code
            ORDER BY month_num, day_of_month, crs_dep_time NULLS FIRST
        ) - row_number() OVER (
            PARTITION BY carrier_code, flight_num, origin_code, dest_code, late
            ORDER BY month_num, day_of_month, crs_dep_time NULLS FIRST
        ) AS stretch
    FROM known_delays
    WHERE carrier_code IS NOT NULL AND flight_num IS NOT NULL AND day_of_month IS NOT NULL
), measured AS (
    SELECT
        *, count(*) OVER (PARTITION BY carrier_code, flight_num, origin_code, dest_code, late, stretch) AS streak
    FROM numbered
)
SELECT
    carrier_code, flight_num, origin_code, dest_code,
    count(*) AS flights,
    count(*) FILTER (late) AS late_flights,
    max(streak) FILTER (late) AS longest_late_streak,
    max(dep_delay_minutes) AS worst_delay_minutes,
    CASE
        WHEN late_flights = 1 THEN 'one_off'
        WHEN late_flights >= 3 AND late_flights >= flights / 2 THEN 'recurring'
        ELSE 'occasional'
    END AS delay_pattern
FROM measured
GROUP BY carrier_code, flight_num, origin_code, dest_code
HAVING late_flights > 0
