WITH arrivals AS (
    SELECT
        bronze.flight,
        silver.eh_offset IS NOT NULL AS in_silver,
        timezone('UTC', bronze.eh_enqueued_time)::DATE
            - try(make_date(2025, bronze.month_num, bronze.day_of_month)) AS lateness
    FROM usable_bronze_events AS bronze
    LEFT JOIN stored_flights AS silver ON silver.flight IS NOT DISTINCT FROM bronze.flight
)
SELECT
    lateness::INT AS days_late,
    count(*) AS event_rows,
    count(DISTINCT flight) AS flights,
    count(DISTINCT flight) FILTER (in_silver) AS flights_in_silver,
    100 * sum(count(*)) OVER (ORDER BY lateness) / sum(count(*)) OVER () AS cumulative_pct
FROM arrivals
WHERE lateness IS NOT NULL
GROUP BY lateness
