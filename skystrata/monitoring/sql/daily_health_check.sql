WITH ended AS (
    SELECT *, timezone('UTC', ended_at)::DATE AS ended_on FROM task_runs
), captured AS (
    SELECT timezone('UTC', ingest_ts)::DATE AS ingest_date, month_num IS NULL OR origin IS NULL OR dest IS NULL AS invalid
    FROM bronze_events
), first_seen AS (
    SELECT timezone('UTC', min(event.ingest_ts))::DATE AS ingest_date FROM usable_bronze_events GROUP BY flight
), days AS (
    SELECT
        check_date,
        (SELECT count(*) FROM captured WHERE ingest_date <= check_date) AS bronze_rows,
        (SELECT count(*) FROM first_seen WHERE ingest_date <= check_date) AS flight_rows,
        (SELECT count(*) FROM captured WHERE ingest_date = check_date) AS new_rows,
        (SELECT count(*) FROM captured WHERE invalid AND ingest_date = check_date) AS quarantined_rows,
        (SELECT count(*) FROM captured WHERE invalid AND ingest_date = check_date - 1) AS quarantined_before,
        (SELECT arg_max(run_id, (ended_at, task_run_id)) FROM ended WHERE ended_on <= check_date) AS last_run
    FROM (SELECT DISTINCT timezone('UTC', started_at)::DATE AS check_date FROM task_runs)
), checked AS (
    SELECT
        check_date, bronze_rows, flight_rows, quarantined_rows,
        (
            SELECT count(DISTINCT task_name) FROM ended
            WHERE ended_on <= check_date AND run_id = last_run AND result_state = 'SUCCESS'
                AND task_name IN ('bronze_ingest', 'silver_merge', 'gold_refresh')
        ) = 3 AS run_ok,
        bronze_rows > 0 AND flight_rows > 0 AS counts_ok,
        new_rows > 0 AS fresh_ok,
        quarantined_rows <= 2 * greatest(quarantined_before, 1) AS quarantine_ok,
        coalesce((
            SELECT max(started_at) FILTER (task_name = 'gold_refresh')
                >= max(ended_at) FILTER (task_name = 'silver_merge')
            FROM ended
            WHERE ended_on <= check_date AND result_state = 'SUCCESS'
        ), false) AS order_ok
    FROM days
)
SELECT *, run_ok AND counts_ok AND fresh_ok AND quarantine_ok AND order_ok AS healthy FROM checked
