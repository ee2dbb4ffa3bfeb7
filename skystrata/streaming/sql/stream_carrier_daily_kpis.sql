SELECT
    carrier_code, month_num, day_of_month,
    count(*) AS flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(*) FILTER (cancelled = 0 AND dep_delay_minutes < 15) AS on_time_flights,
    avg(dep_delay_minutes) FILTER (cancelled = 0) AS avg_delay_minutes
FROM newest_on_hub
GROUP BY ALL
