SELECT
    field_name,
    count(*) AS messages,
    min(eh_enqueued_time) AS first_seen,
    max(eh_enqueued_time) AS last_seen,
    count(DISTINCT enqueue_date) AS days_seen
FROM hub_members
WHERE is_new
GROUP BY ALL
