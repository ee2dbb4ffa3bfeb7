SELECT
    unnest(['silver', 'fact_flights']) AS table_name,
    count(*) AS row_count,
    coalesce(sum(dep_delay_minutes), 0)::BIGINT AS delay_minutes,
    count(*) FILTER (cancelled = 1) AS cancelled_flights
FROM merged_newest_on_hub
UNION ALL
SELECT *, NULL, NULL FROM (
    SELECT 'bronze_raw', count(*) FROM hub_events
    UNION ALL
    SELECT 'bronze_valid', count(*) FROM hub_events WHERE NOT (month_num IS NULL OR origin IS NULL OR dest IS NULL)
    UNION ALL
    SELECT 'quarantine', count(*) FROM hub_events WHERE month_num IS NULL OR origin IS NULL OR dest IS NULL
    UNION ALL
    SELECT 'dim_carrier', count(DISTINCT carrier_code) FROM merged_newest_on_hub
    UNION ALL
    SELECT 'dim_airport', count(DISTINCT code)
    FROM (SELECT unnest([origin_code, dest_code]) AS code FROM merged_newest_on_hub)
    UNION ALL
    SELECT 'dim_date', count(DISTINCT (month_num, day_of_month))
    FROM merged_newest_on_hub WHERE day_of_month IS NOT NULL
)
