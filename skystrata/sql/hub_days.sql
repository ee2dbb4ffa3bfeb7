-- The distinct readable messages of each day.
SELECT timezone('UTC', eh_enqueued_time)::DATE AS enqueue_date, count(DISTINCT (eh_partition_id, eh_offset)) AS messages
FROM hub_events
WHERE readable
GROUP BY ALL
