SELECT
    origin_code, dest_code, total_flights,
    worst AS worst_delay_minutes,
    mean AS avg_delay,
    mean_without_worst AS avg_delay_without_worst,
    avg(mean) OVER () AS network_avg_delay,
    mean > network_avg_delay AND mean_without_worst <= network_avg_delay AS outlier_driven
FROM benchmarked_routes
