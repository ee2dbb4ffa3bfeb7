WITH delayed AS (
    SELECT
        carrier_code, month_num,
        greatest(carrier_delay_minutes, 0)::BIGINT + greatest(late_aircraft_delay_minutes, 0) AS own,
        own + greatest(weather_delay_minutes, 0) + greatest(nas_delay_minutes, 0)
            + greatest(security_delay_minutes, 0) AS attributed
    FROM silver_flights
    WHERE dep_delay_minutes >= 15
), months AS (
    SELECT month_num, 100 * sum(own) / nullif(sum(attributed), 0) AS network_pct FROM delayed GROUP BY ALL
)
SELECT
    carrier_code, month_num,
    count(*) AS delayed_flights,
    sum(attributed)::BIGINT AS attributed_minutes,
    sum(own)::BIGINT AS controllable_minutes,
    round((100 * sum(own) / nullif(sum(attributed), 0))::DECIMAL(28, 10), 2)::DOUBLE AS controllable_pct,
    round(any_value(network_pct)::DECIMAL(28, 10), 2)::DOUBLE AS network_controllable_pct
FROM delayed JOIN months USING (month_num)
GROUP BY ALL
