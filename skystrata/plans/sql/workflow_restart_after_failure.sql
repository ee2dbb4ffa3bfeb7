WITH runs(run_no, task_name, result_state, sees_all) AS (VALUES
    (1, 'bronze_ingest', 'SUCCESS', false), (1, 'silver_merge', 'SUCCESS', false),
    (1, 'gold_refresh', 'SUCCESS', false),
    (2, 'bronze_ingest', 'SUCCESS', true), (2, 'silver_merge', 'FAILED', false),
    (2, 'gold_refresh', 'SKIPPED', false),
    (3, 'bronze_ingest', 'SUCCESS', true), (3, 'silver_merge', 'SUCCESS', true),
    (3, 'gold_refresh', 'SUCCESS', true)
), bronze AS (
    SELECT runs.*, count(eh_offset) AS row_count
    FROM runs
    LEFT JOIN hub_messages ON sees_all OR eh_enqueued_time < TIMESTAMPTZ '2025-11-20 00:00:00+00'
    WHERE task_name = 'bronze_ingest'
    GROUP BY ALL
), flights AS (
    SELECT runs.*, eh_offset, dep_delay_minutes
    FROM runs
    LEFT JOIN usable_hub_events ON sees_all OR eh_enqueued_time < TIMESTAMPTZ '2025-11-20 00:00:00+00'
    WHERE task_name <> 'bronze_ingest'
    QUALIFY row_number() OVER (PARTITION BY run_no, task_name, flight ORDER BY recency DESC) = 1
)
SELECT run_no, task_name, result_state, row_count, NULL::BIGINT AS delay_minutes FROM bronze
UNION ALL
SELECT run_no, task_name, result_state, count(eh_offset), coalesce(sum(dep_delay_minutes), 0)::BIGINT
FROM flights
GROUP BY ALL
