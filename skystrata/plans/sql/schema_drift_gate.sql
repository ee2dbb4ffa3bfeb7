WITH seen AS (
    SELECT enqueue_date, field_name, is_new, count(*) FILTER (NOT typed) > count(*) FILTER (typed) AS retyped
    FROM hub_members
    GROUP BY ALL
), listed AS (
    SELECT
        *,
        (
            SELECT string_agg(field_name, ',' ORDER BY field_name) FROM seen
            WHERE seen.enqueue_date = today.enqueue_date AND is_new
        ) AS added,
        (
            SELECT string_agg(field_name, ',' ORDER BY field_name) FROM source_fields
            WHERE field_name NOT IN (SELECT field_name FROM seen WHERE seen.enqueue_date = today.enqueue_date)
        ) AS lost,
        (
            SELECT string_agg(field_name, ',' ORDER BY field_name) FROM seen
            WHERE seen.enqueue_date = today.enqueue_date AND retyped
        ) AS changed
    FROM hub_days AS today
)
SELECT
    enqueue_date, messages,
    coalesce(added, '') AS new_fields,
    coalesce(lost, '') AS missing_fields,
    coalesce(changed, '') AS retyped_fields,
    CASE
        WHEN coalesce(lost, changed) IS NOT NULL THEN 'breaking'
        WHEN added IS NOT NULL THEN 'additive'
        ELSE 'none'
    END AS verdict,
    count(coalesce(lost, changed)) OVER (ORDER BY enqueue_date) = 0 AS propagated
FROM listed
