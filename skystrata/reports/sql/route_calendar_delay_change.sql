WITH days AS (
    SELECT
        origin_code, dest_code,
        try(make_date(2025, month_num, day_of_month)) AS flight_date,
        count(*) AS flown,
        round(avg(dep_delay_minutes)::DECIMAL(28, 10), 2) AS mean
    FROM known_delays
    GROUP BY ALL
), calendar AS (
    SELECT
        origin_code, dest_code,
        unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY))::DATE AS flight_date
    FROM days
    GROUP BY origin_code, dest_code
)
SELECT
    origin_code, dest_code, flight_date,
    coalesce(flown, 0) AS flights,
    mean::DOUBLE AS avg_delay_today,
    (lag(mean) OVER by_date)::DOUBLE AS avg_delay_yesterday,
    (mean - lag(mean) OVER by_date)::DOUBLE AS delay_change
FROM calendar LEFT JOIN days USING (origin_code, dest_code, flight_date)
WINDOW by_date AS (PARTITION BY origin_code, dest_code ORDER BY flight_date)
