-- The routes with 30 known delays or more, each beside the mean of their rounded means.
SELECT
    *,
    avg(rounded_mean) OVER () AS benchmark,
    rounded_mean * count(*) OVER () > sum(rounded_mean) OVER () AS worse
FROM (
    SELECT
        route, origin_code, dest_code,
        count(*) AS total_flights,
        avg(dep_delay_minutes) AS mean,
        round(avg(dep_delay_minutes)::DECIMAL(22, 10), 2) AS rounded_mean,
        median(dep_delay_minutes) AS middle,
        max(dep_delay_minutes) AS worst,
        (sum(dep_delay_minutes) - max(dep_delay_minutes)) / (count(*) - 1) AS mean_without_worst
    FROM known_delays
    GROUP BY ALL
    HAVING total_flights >= 30
)
