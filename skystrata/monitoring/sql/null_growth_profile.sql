WITH profiles AS (
    SELECT
        timezone('UTC', ingest_ts)::DATE AS ingest_date,
        column_name,
        count(*) AS row_count,
        count(*) FILTER (content IS NULL) AS null_rows,
        count(*) FILTER (content = '') AS empty_rows
    FROM bronze_events UNPIVOT INCLUDE NULLS (content FOR column_name IN (
        COLUMNS(* EXCLUDE (eh_offset, eh_partition_id, eh_enqueued_time, ingest_ts, row_num, corrupt_record))
    ))
    GROUP BY ALL
)
SELECT
    *,
    100 * null_rows / row_count AS null_pct,
    lag(100 * null_rows / row_count) OVER (PARTITION BY column_name ORDER BY ingest_date) AS previous_null_pct
FROM profiles
