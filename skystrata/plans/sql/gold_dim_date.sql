WITH votes AS (
    SELECT
        month_num, day_of_month,
        CASE WHEN day_of_week BETWEEN 1 AND 7 THEN day_of_week END AS day_of_week,
        count(*) AS flights
    FROM silver_flights
    WHERE day_of_month IS NOT NULL
    GROUP BY ALL
)
SELECT
    month_num, day_of_month, day_of_week,
    coalesce(
        ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][day_of_week], 'Unknown'
    ) AS day_name
FROM votes
QUALIFY row_number() OVER (
    PARTITION BY month_num, day_of_month ORDER BY day_of_week IS NULL, flights DESC, day_of_week
) = 1
