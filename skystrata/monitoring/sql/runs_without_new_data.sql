WITH first_captures AS (
    SELECT min(ingest_ts) AS ingest_ts FROM bronze_events GROUP BY eh_partition_id, eh_offset
), counted AS (
    SELECT
        task_run_id, run_id, started_at,
        (SELECT count(*) FROM bronze_events WHERE ingest_ts BETWEEN started_at AND ended_at) AS rows_ingested,
        (SELECT count(*) FROM first_captures WHERE ingest_ts BETWEEN started_at AND ended_at) AS new_messages
    FROM task_runs
    WHERE task_name = 'bronze_ingest' AND result_state = 'SUCCESS' AND ended_at IS NOT NULL
)
SELECT *, new_messages = 0 AS no_new_data FROM counted
