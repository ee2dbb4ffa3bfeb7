WITH contested AS (
    SELECT
        eh_partition_id AS file_id, eh_offset AS row_num,
        EXISTS (SELECT 1 FROM stored_flights AS known WHERE known.flight IS NOT DISTINCT FROM sent.flight) AS was_known,
        first_value(eh_partition_id) OVER by_recency AS winner_file_id,
        first_value(eh_offset) OVER by_recency AS winner_row_num,
        first_value(dep_delay_minutes) OVER by_recency AS dep_delay_minutes
    FROM usable_csv_events AS sent
    WINDOW by_recency AS (PARTITION BY flight ORDER BY recency DESC)
), routed AS (
    SELECT eh_partition_id AS file_id, eh_offset AS row_num, month_num || origin || dest IS NULL AS is_invalid
    FROM csv_events
)
SELECT
    file_id, row_num,
    CASE
        WHEN NOT published THEN 'rejected'
        WHEN is_invalid THEN 'quarantined'
        WHEN winner_file_id IS NULL THEN 'unusable'
        WHEN (winner_file_id, winner_row_num) <> (file_id, row_num) THEN 'superseded'
        WHEN was_known THEN 'updated'
        ELSE 'inserted'
    END AS fate,
    winner_file_id, winner_row_num, dep_delay_minutes
FROM csv_records LEFT JOIN routed USING (file_id, row_num) LEFT JOIN contested USING (file_id, row_num)
