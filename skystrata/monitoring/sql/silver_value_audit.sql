WITH judged AS (
    SELECT
        month_num,
        try_cast('2025-' || month_num || '-' || day_of_month AS DATE) AS flight_date,
        flight_date IS NULL AS real_date,
        flight_date IS NOT NULL AND isodow(flight_date) IS DISTINCT FROM day_of_week AS weekday_matches_date,
        NOT (regexp_full_match(origin_code, '[A-Z0-9]{3}') AND regexp_full_match(dest_code, '[A-Z0-9]{3}'))
            AS well_formed_airports,
        cancelled IS NULL OR cancelled NOT IN (0, 1) AS flown_or_cancelled,
        cancelled = 0 AND dep_delay_minutes IS NULL AS delay_known_if_flown,
        cancelled = 1 AND dep_delay_minutes IS NOT NULL AS no_delay_if_cancelled,
        dep_delay_minutes < 0 OR dep_delay_minutes >= 1440 AS delay_within_a_day,
        list_sum([
            carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes,
            late_aircraft_delay_minutes
        ]) <> arr_delay_minutes AS causes_add_up
    FROM silver_flights
), findings AS (
    SELECT * FROM judged UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (month_num, flight_date))))
)
SELECT month_num, rule_name, count(*) FILTER (broken IS NOT TRUE) AS passed, count(*) FILTER (broken) AS failed
FROM findings
GROUP BY ALL
