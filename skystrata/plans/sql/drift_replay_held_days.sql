WITH first_break AS (
    SELECT coalesce(min(enqueue_date), DATE '9999-01-01') AS day FROM schema_drift_gate WHERE verdict = 'breaking'
), held AS (
    SELECT DISTINCT
        eh_partition_id, eh_offset, timezone('UTC', eh_enqueued_time)::DATE AS day, document, dep_delay_new, cancelled
    FROM remapped_events
    WHERE readable AND timezone('UTC', eh_enqueued_time)::DATE >= (SELECT day FROM first_break)
), contents AS (
    SELECT
        day, field_name,
        json_exists(document, field_name)
            OR field_name = 'DEP_DELAY_NEW' AND json_exists(document, 'DEP_DELAY_MINUTES') AS present,
        CASE field_name
            WHEN 'DEP_DELAY_NEW' THEN dep_delay_new WHEN 'CANCELLED' THEN cancelled ELSE document ->> field_name
        END AS content,
        regexp_extract(content, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS digits,
        CASE
            WHEN NOT regexp_matches(coalesce(content, ''), '[^ ]') THEN NULL
            WHEN data_type = 'int' THEN try_cast(digits AS INT) IS NOT NULL
            WHEN data_type = 'bigint' THEN try_cast(digits AS BIGINT) IS NOT NULL
        END AS well_typed
    FROM held JOIN source_fields ON true
), next_break AS (
    SELECT coalesce(min(day), DATE '9999-01-01') AS day FROM (
        SELECT day FROM contents GROUP BY day, field_name
        HAVING NOT bool_or(present) OR count(*) FILTER (NOT well_typed) > count(*) FILTER (well_typed)
    )
), passed AS (
    SELECT * EXCLUDE (event), false AS replayed FROM usable_hub_events
    WHERE timezone('UTC', eh_enqueued_time)::DATE < (SELECT day FROM first_break)
    UNION ALL
    SELECT * EXCLUDE (event), true FROM usable_remapped_events
    WHERE timezone('UTC', eh_enqueued_time)::DATE >= (SELECT day FROM first_break)
        AND timezone('UTC', eh_enqueued_time)::DATE < (SELECT day FROM next_break)
)
SELECT * EXCLUDE (flight, recency) FROM passed
QUALIFY row_number() OVER (PARTITION BY flight ORDER BY recency DESC) = 1
