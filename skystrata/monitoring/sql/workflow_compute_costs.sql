WITH attempts AS (
    SELECT
        task_runs.*,
        epoch_us(ended_at) - epoch_us(task_runs.started_at) AS spent,
        ingests.new_messages AS captured,
        task_runs.run_id IN (SELECT run_id FROM runs_without_new_data GROUP BY run_id HAVING bool_and(no_new_data)) AS idle
    FROM task_runs LEFT JOIN runs_without_new_data AS ingests USING (task_run_id)
    WHERE ended_at IS NOT NULL AND result_state IS DISTINCT FROM 'SKIPPED'
)
SELECT
    timezone('UTC', started_at)::DATE AS run_date,
    count(*) AS attempts,
    sum(spent) / 1e6 AS compute_seconds,
    coalesce(sum(spent) FILTER (result_state IN ('FAILED', 'CANCELED')), 0) / 1e6 AS failed_seconds,
    coalesce(sum(spent) FILTER (result_state = 'SUCCESS' AND idle), 0) / 1e6 AS idle_seconds,
    coalesce(sum(captured), 0)::BIGINT AS new_messages,
    1000 * compute_seconds / nullif(sum(captured), 0) AS seconds_per_1000_messages
FROM attempts
GROUP BY ALL
