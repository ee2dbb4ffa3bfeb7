WITH runs AS (
    SELECT run_id, max(ended_at) AS checked_at FROM task_runs GROUP BY run_id HAVING count(ended_at) > 0
), instants AS (
    SELECT *, checked_at - to_hours(24 * back) AS instant
    FROM runs, range(9) AS steps(back), (VALUES ('bronze'), ('silver'), ('gold')) AS layers(layer_name)
), successes AS (
    SELECT * FROM task_runs WHERE result_state = 'SUCCESS'
), in_silver AS (
    SELECT *, CASE WHEN layer_name = 'gold' THEN (
        SELECT max(started_at) FROM successes WHERE task_name = 'gold_refresh' AND ended_at <= instant
    ) ELSE instant END AS silver_instant
    FROM instants
), cutoffs AS (
    SELECT *, (
        SELECT max(started_at) FROM successes WHERE task_name = 'silver_merge' AND ended_at <= silver_instant
    ) AS cutoff
    FROM in_silver
), added_flights AS (
    SELECT min(event.ingest_ts) AS first_seen
    FROM usable_bronze_events AS sent ANTI JOIN stored_flights AS known ON known.flight IS NOT DISTINCT FROM sent.flight
    GROUP BY sent.flight
), sizes AS (
    SELECT *, CASE
        WHEN layer_name = 'bronze' THEN (SELECT count(*) FROM bronze_events WHERE ingest_ts <= instant)
        WHEN silver_instant IS NULL THEN 0
        ELSE (SELECT count(*) FROM silver_flights) + (SELECT count(*) FROM added_flights WHERE first_seen <= cutoff)
    END AS size
    FROM cutoffs
), series AS (
    SELECT run_id, layer_name, checked_at, list(size ORDER BY back) AS counts FROM sizes GROUP BY ALL
)
SELECT
    run_id, layer_name, checked_at,
    counts[1] AS row_count,
    counts[1] - counts[2] AS rows_added,
    list_median([
        counts[step] - counts[step + 1] FOR step IN range(2, 9) IF counts[step] > counts[step + 1]
    ]) AS usual_added,
    CASE
        WHEN row_count = 0 THEN 'empty'
        WHEN usual_added IS NULL THEN 'no_history'
        WHEN rows_added < usual_added / 2 THEN 'too_few'
        WHEN rows_added > usual_added * 2 THEN 'too_many'
        ELSE 'plausible'
    END AS verdict
FROM series
