WITH days AS (
    SELECT
        op_unique_carrier,
        timezone('UTC', ingest_ts)::DATE AS ingest_date,
        count(*) AS raw_rows,
        count(*) FILTER (month_num IS NULL OR origin IS NULL OR dest IS NULL) AS quarantined_rows
    FROM bronze_events
    GROUP BY ALL
)
SELECT
    *,
    (sum(quarantined_rows) OVER by_day)::BIGINT AS quarantine_total,
    lag(quarantined_rows) OVER by_day AS previous_quarantined,
    previous_quarantined IS NOT NULL AND quarantined_rows > 2 * greatest(previous_quarantined, 1)
        AS unexpected_growth
FROM days
WINDOW by_day AS (PARTITION BY op_unique_carrier ORDER BY ingest_date)
