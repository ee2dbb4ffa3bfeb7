SELECT
    carrier_code,
    count(*) AS flights,
    count(flown_delay) AS delay_flights,
    nullif(corr(flown_delay, distance_miles), 'NaN') AS delay_correlation,
    1000 * nullif(regr_slope(flown_delay, distance_miles), 'NaN') AS minutes_per_1000_miles,
    nullif(corr(cancelled, distance_miles), 'NaN') AS cancellation_correlation
FROM scored_flights
WHERE distance_miles IS NOT NULL AND cancelled IN (0, 1)
GROUP BY ALL
