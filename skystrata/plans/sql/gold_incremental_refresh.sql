SELECT
    origin_code, dest_code, month_num, day_of_month,
    count(*) AS flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    coalesce(sum(dep_delay_minutes) FILTER (cancelled = 0), 0)::BIGINT AS delay_minutes,
    bool_or(changed) AS refreshed
FROM merged_newest_in_bronze
GROUP BY ALL
