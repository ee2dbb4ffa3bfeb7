WITH thresholds AS (
    SELECT
        origin_code, dest_code,
        list_sort(list(dep_delay_minutes))[(count(*) * 95 + 99) // 100] AS threshold_minutes
    FROM known_delays
    GROUP BY ALL
    HAVING count(*) >= 30
)
SELECT DISTINCT
    eh_offset, eh_partition_id, eh_enqueued_time,
    carrier_code, flight_num, origin_code, dest_code, dep_delay_minutes, threshold_minutes
FROM usable_hub_events JOIN thresholds USING (origin_code, dest_code)
WHERE cancelled = 0 AND dep_delay_minutes >= 15 AND dep_delay_minutes > threshold_minutes
