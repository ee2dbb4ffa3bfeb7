WITH seen AS (
    SELECT enqueue_date, field_name, is_new, count(*) AS carrying FROM hub_members GROUP BY ALL
), together AS (
    SELECT DISTINCT added.field_name AS new_name, other.field_name AS old_name
    FROM hub_members AS added JOIN hub_members AS other USING (eh_partition_id, eh_offset)
    WHERE added.is_new
), lacking AS (
    SELECT enqueue_date, field_name, messages, messages - coalesce(carrying, 0) AS absent_messages
    FROM (SELECT *, unnest((SELECT list(field_name) FROM source_fields)) AS field_name FROM hub_days)
    LEFT JOIN seen USING (enqueue_date, field_name)
    WHERE absent_messages > 0
)
SELECT
    *,
    absent_messages = messages AS vanished,
    (
        SELECT arg_min(seen.field_name, (-carrying, seen.field_name)) FROM seen
        WHERE is_new
            AND seen.enqueue_date = lacking.enqueue_date
            AND seen.field_name NOT IN (SELECT new_name FROM together WHERE old_name = lacking.field_name)
    ) AS rename_candidate
FROM lacking
