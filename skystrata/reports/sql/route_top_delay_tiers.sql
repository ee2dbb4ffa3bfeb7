SELECT
    route, day_of_month, flight_num, dep_delay_minutes,
    (dense_rank() OVER (PARTITION BY route ORDER BY dep_delay_minutes DESC))::INT AS delay_rank
FROM known_delays
QUALIFY delay_rank <= 3
