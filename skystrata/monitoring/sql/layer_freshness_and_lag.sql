WITH messages AS (
    SELECT 1 AS layer, eh_offset, eh_partition_id, eh_enqueued_time FROM hub_messages
    UNION ALL
    SELECT 2, eh_offset, eh_partition_id, eh_enqueued_time FROM bronze_events
    UNION ALL
    SELECT 3, eh_offset, eh_partition_id, eh_enqueued_time FROM silver_flights
), states AS (
    SELECT
        layer, eh_partition_id,
        count(eh_offset) AS row_count, max(eh_enqueued_time) AS newest_enqueued, max(eh_offset) AS last_offset
    FROM (SELECT DISTINCT eh_partition_id, unnest([1, 2, 3]) AS layer FROM messages)
    LEFT JOIN messages USING (layer, eh_partition_id)
    GROUP BY ALL
)
SELECT
    ['hub', 'bronze', 'silver'][layer] AS layer_name, eh_partition_id, row_count, newest_enqueued,
    coalesce(newest_enqueued >= TIMESTAMPTZ '2025-12-11 00:00:00+00', false) AS is_fresh,
    (
        epoch_us(lag(newest_enqueued) OVER (PARTITION BY eh_partition_id ORDER BY layer))
            - epoch_us(newest_enqueued)
    ) / 1e6 AS lag_seconds,
    CASE WHEN layer > 1 THEN (
        SELECT count(DISTINCT eh_offset) FROM messages
        WHERE messages.layer = states.layer - 1
            AND messages.eh_partition_id = states.eh_partition_id
            AND (last_offset IS NULL OR eh_offset > last_offset)
    ) END AS pending_messages
FROM states
