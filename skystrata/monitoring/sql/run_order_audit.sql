SELECT
    task_run_id, run_id, task_name,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    duration_seconds > 600 AS over_limit,
    task_name IN ('silver_merge', 'gold_refresh') AND NOT EXISTS (
        SELECT 1 FROM task_runs AS upstream
        WHERE upstream.run_id = task.run_id
            AND upstream.task_name = if(task.task_name = 'silver_merge', 'bronze_ingest', 'silver_merge')
            AND upstream.result_state = 'SUCCESS'
            AND upstream.ended_at <= task.started_at
    ) AS out_of_order
FROM task_runs AS task
WHERE result_state IS DISTINCT FROM 'SKIPPED'
