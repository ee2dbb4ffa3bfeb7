WITH sent AS (
    SELECT DISTINCT * FROM hub_messages
), seconds AS (
    SELECT
        date_trunc('second', timezone('UTC', eh_enqueued_time)) AS clock,
        count(*) AS taken,
        coalesce(sum(strlen(payload)), 0) AS bytes
    FROM sent
    GROUP BY ALL
)
SELECT
    clock::DATE AS enqueue_date,
    sum(taken)::BIGINT AS messages,
    sum(bytes)::BIGINT AS payload_bytes,
    max(taken) AS peak_messages_per_second,
    max(bytes)::BIGINT AS peak_bytes_per_second,
    greatest(ceil(max(taken) / 1000), ceil(max(bytes) / 1048576))::BIGINT AS capacity_units
FROM seconds
GROUP BY ALL
