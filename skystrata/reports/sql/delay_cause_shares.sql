WITH causes AS (
    SELECT
        unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS delay_type,
        unnest([
            carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes,
            late_aircraft_delay_minutes
        ]) AS attributed
    FROM silver_flights
    WHERE dep_delay_minutes >= 15
), counted AS (
    SELECT * FROM causes WHERE attributed > 0
)
SELECT
    delay_type,
    sum(attributed)::BIGINT AS total_delay_minutes,
    round((100 * sum(attributed) / (SELECT sum(attributed) FROM counted))::DECIMAL(28, 10), 2)::DOUBLE
        AS pct_of_total_delay
FROM counted
GROUP BY delay_type
