WITH attempts AS (
    SELECT
        *,
        lead(if(result_state = 'SUCCESS', task_run_id, NULL) IGNORE NULLS) OVER in_order AS recovery_id,
        lead(if(result_state = 'SUCCESS', ended_at, NULL) IGNORE NULLS) OVER in_order AS recovered_at
    FROM task_runs
    WHERE ended_at IS NOT NULL AND result_state IN ('SUCCESS', 'FAILED', 'CANCELED')
    WINDOW in_order AS (PARTITION BY task_name ORDER BY started_at, task_run_id)
), incidents AS (
    SELECT
        first(task_run_id ORDER BY started_at, task_run_id) AS first_task_run_id,
        task_name,
        min(started_at) AS started_at,
        recovered_at,
        count(*) AS failed_attempts,
        count(DISTINCT run_id) AS runs_affected
    FROM attempts
    WHERE result_state <> 'SUCCESS'
    GROUP BY task_name, recovery_id, recovered_at
)
SELECT
    *,
    (
        SELECT count(DISTINCT (eh_partition_id, eh_offset)) FROM bronze_events
        WHERE eh_enqueued_time >= started_at AND eh_enqueued_time < coalesce(recovered_at, 'infinity')
    ) AS messages_held
FROM incidents
